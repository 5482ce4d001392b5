"""Business queries: dimensions, report (ADS) tables, credit analytics and data checks.

Each query has a builder that takes DataFrames and a function of
``(spark, folder)`` that reads the source tables from ``folder`` and runs it.
"""
