"""Source tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` with its own schema.

    In place of a folder, every query also takes a source: an object with ``read(name)``, such as
    :class:`ledgerstack.sources.catalog.CatalogSource`.
    """
    return spark.read.parquet(table_path(folder, name)) if isinstance(folder, str) else folder.read(name)


class FolderSource:
    """A set of source tables kept as Parquet under one folder.

    It offers the same two calls as :class:`ledgerstack.sources.jdbc.JdbcSource`,
    so ingest jobs do not care where their source lives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(table_path(self.folder, name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)
