"""Table writers: replace, append, Hive delimited text, and partition replacement.

All writers go through the session catalog, so tables land in the cluster's
table folder (shared storage) and can be read back by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

# Hive's default text layout: fields separated by U+0001, NULL written as \N.
HIVE_FIELD_SEPARATOR = "\u0001"
HIVE_NULL = "\\N"
HIVE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def schema_ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace managed Parquet table ``name`` with ``df``'s rows and schema."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to table ``name`` matching columns by name; create the table if absent.

    No de-duplication: appending the same rows twice stores them twice.  A frame
    with a column the table lacks is rejected before anything is written.
    """
    df.write.mode("append").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def hive_support(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def write_hive_text_table(df: DataFrame, name: str) -> DataFrame:
    """Replace ``name`` with a table stored as Hive delimited text.

    With Hive support the table is a Hive SerDe text table (``timestamp_ntz``
    columns become Hive ``TIMESTAMP``, which has no zone; the returned read-back
    restores the input's column types).  Without it the same
    file layout is written through Spark's text (CSV) source: one line per row,
    U+0001 between fields, ``\\N`` for NULL, no quoting and no trimming, and
    timestamps with microseconds.
    """
    spark = df.sparkSession
    if hive_support(spark):
        # Hive has no TIMESTAMP_NTZ; its TIMESTAMP is zone-less too, so the
        # written text keeps the same wall-clock value.
        hive_cols = [F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
                     else F.col(f.name) for f in df.schema.fields]
        df.select(*hive_cols).write.mode("overwrite").format("hive").option("fileFormat", "textfile") \
            .saveAsTable(name)
        return spark.table(name).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"""
        CREATE TABLE {name} ({schema_ddl(df.schema)}) USING csv
        OPTIONS (sep '{HIVE_FIELD_SEPARATOR}', nullValue '\\\\N', emptyValue '', quote '',
                 escapeQuotes 'false', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false',
                 timestampNTZFormat '{HIVE_TIMESTAMP_FORMAT}', timestampFormat '{HIVE_TIMESTAMP_FORMAT}',
                 encoding 'UTF-8', header 'false', multiLine 'false')
    """)
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def create_partitioned_table(spark: SparkSession, name: str, schema: StructType,
                             partition_cols: list[str]) -> None:
    """Create a Parquet table partitioned by ``partition_cols`` whose overwrites are per partition.

    The table option ``partitionOverwriteMode=dynamic`` makes an overwrite
    replace only the partitions present in the written rows, whatever the
    session setting is.
    """
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(schema)}) USING parquet
        PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})
        OPTIONS ('partitionOverwriteMode' 'dynamic')
    """)


def insert_overwrite_partitions(df: DataFrame, name: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` into partitioned table ``name`` by position, replacing only its partitions.

    Partitions absent from ``df`` are never touched.  The table is created from
    ``df``'s schema when missing (``partition_cols`` then names the partition
    columns, which must be the last columns of ``df``).
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        if not partition_cols:
            raise ValueError(f"table {name} does not exist and no partition columns were given")
        create_partitioned_table(spark, name, df.schema, partition_cols)
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def overwrite_partition(df: DataFrame, name: str, partition: dict[str, str]) -> DataFrame:
    """Replace exactly one static partition of ``name`` with ``df`` (empty ``df`` empties it).

    ``df`` holds the non-partition columns in table order.  Naming the partition
    clears it even when there are no rows, which a dynamic overwrite cannot do.
    """
    spark = df.sparkSession
    view = f"__rows_{abs(hash((name, tuple(partition.items())))) % 10**9}"
    df.createOrReplaceTempView(view)
    spec = ", ".join(f"`{k}` = '{v}'" for k, v in partition.items())
    cols = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(name)


def with_literal(df: DataFrame, name: str, value, dtype: str) -> DataFrame:
    return df.withColumn(name, F.lit(value).cast(dtype))
