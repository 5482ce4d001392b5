"""Table manifests shipped with the package: one table name per line, in load order."""
