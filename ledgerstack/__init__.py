"""ledgerstack: a PySpark toolkit for a layered lending data platform.

The package loads source tables into a raw (ODS) layer, builds dimension
tables such as the calendar, keeps daily partitioned snapshots, derives report
(ADS) tables and exports them to a serving database.  Every job is written with
DataFrame / Spark SQL operations so that Catalyst plans it and the work is
spread across the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "jobs", "streaming"]
