"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below ``spark.checkpoint.dir``, with its file system's scheme.

    All folders of one application lie in one, named by its id, so that they can be expired together.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{context.applicationId}")
    top = path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"{top}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that later steps don't recompute it.

    The files survive lost executors.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
