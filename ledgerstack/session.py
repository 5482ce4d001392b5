"""Session helpers: a tuned SparkSession, scratch databases and the checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for the batch jobs.  Shuffle partitions are a
# starting point only: adaptive execution coalesces small partitions and splits
# skewed ones at run time, so the same value serves small and large inputs.
# A lookup table whose files are below 10 MB is broadcast at once, so the large
# side isn't shuffled; any other side is broadcast once adaptive execution has
# measured it to be below its own threshold.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerstack",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with these defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``; used to cut lineage and keep progress.

    The cluster names this folder; jobs never fall back to a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_database(spark: SparkSession, prefix: str = "ls") -> str:
    """Create a database with a fresh name in the session catalog and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def qualified(database: str | None, table: str) -> str:
    """``db.table`` with back-quotes, or just the table when no database is given."""
    return f"`{database}`.`{table}`" if database else f"`{table}`"
