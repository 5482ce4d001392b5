"""Marks on raw rows that have vanished from their source, which day increments never notice."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date_literal
from ..sources.shared import stored
from ..sources.sinks import create_partitioned_table, insert_overwrite_partitions
from .ingest import MERGE_RANGE_WIDTH

MARK = "deleted_on"
RANGE = "key_range"


def create_marked_copy(rows: DataFrame, table: str, key: str, range_width: int = MERGE_RANGE_WIDTH) -> DataFrame:
    """Replace ``table`` by ``rows`` with an empty ``deleted_on``, stored in ranges of ``key``."""
    spark = rows.sparkSession
    ranged = rows.withColumn(MARK, F.lit(None).cast("date")).withColumn(
        RANGE, F.floor(F.col(key) / F.lit(range_width)).cast("bigint"))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_partitioned_table(spark, table, ranged.schema, [RANGE])
    return insert_overwrite_partitions(ranged.hint("rebalance", RANGE), table)


def mark_vanished(source: DataFrame, table: str, key: str, day: str | _dt.date) -> DataFrame:
    """Set ``deleted_on`` to ``day`` for rows whose key the source no longer has, and clear it for keys that returned.

    A row that is marked already keeps its day.  Rows are never added or removed, and rows without a key stay as they
    are.  The keys whose mark changes are found first, by one join of bare keys; then only the key ranges
    that hold them are written again.  A rerun for the same day finds none and writes nothing.
    """
    spark, copy = source.sparkSession, source.sparkSession.table(table)
    there = source.select(key).distinct().withColumn("there", F.lit(True))
    # Present with a mark, or absent without one.
    changes = stored(copy.select(key, RANGE, MARK).where(F.col(key).isNotNull()).join(there, key, "left")
                     .where(F.col("there").isNotNull() == F.col(MARK).isNotNull())
                     .select(key, RANGE, F.col("there").isNull().alias("vanished")).distinct(), "delete-marks")
    if changes.isEmpty():
        return copy
    mark = F.when(F.col("vanished"), F.coalesce(MARK, F.lit(parse_date_literal(day)))).when(
        F.col("vanished").isNull(), F.col(MARK))
    touched = copy.join(changes.select(RANGE).distinct(), RANGE, "left_semi")
    # Written to shared storage first, as the ranges that are read are those replaced.
    marked = stored(touched.join(changes.select(key, "vanished"), key, "left").withColumn(MARK, mark)
                    .select(*copy.columns), "marked-rows")
    insert_overwrite_partitions(marked.hint("rebalance", RANGE), table)
    return spark.table(table)
