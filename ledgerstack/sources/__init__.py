"""Readers for source tables (files, JDBC, catalog), manifests and table writers."""
