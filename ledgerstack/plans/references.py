"""References between the raw tables that point nowhere."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_table

#: Key column of each parent table, and the columns that refer to it.
REFERENCES = {
    ("user_det", "user_id"): [("loan_apply", "user_id"), ("loan_credit", "user_id"), ("repay_plan_item", "user_id"),
                              ("drawal_apply", "user_id"), ("user_md5", "user_id"), ("user_quota", "user_id"),
                              ("user_ocrlog", "user_id")],
    ("channel_info", "id"): [("com_manager_info", "channel_id"), ("loan_apply", "channel_id"), ("loan_credit", "channel_id"),
                             ("user_det", "register_channel_id")],
    ("com_manager_info", "id"): [("loan_apply", "manager_id"), ("loan_credit", "manager_id")],
    ("loan_apply", "id"): [("loan_credit", "apply_id"), ("drawal_apply", "apply_id"),
                           ("loan_apply_credit_report", "apply_id")],
    ("loan_credit", "id"): [("repay_plan_item", "loan_id"), ("repay_plan_item_his", "loan_id")],
    ("repay_plan_item", "id"): [("repay_plan_item_his", "item_id")],
    ("drawal_apply", "id"): [("drawal_companys", "drawal_id")],
    ("dict_product", "product_code"): [("loan_apply", "product_code"), ("loan_credit", "product_code"),
                                       ("repay_plan_item", "product_code")],
    ("dict_citys", "city_code"): [("user_det", "city_code"), ("com_manager_info", "city_code"), ("loan_apply", "city_code")],
    ("dict_provinces", "province_code"): [("dict_citys", "province_code")],
}

REFERENCE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))
         AS n_orphans,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))
         AS n_orphan_values
FROM {table}""" for (parent, key), children in REFERENCES.items() for table, column in children)


def audit_references(parent: DataFrame, children: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows, NULLs and values without a parent row for each column that refers to ``parent``.

    ``parent`` has one column, and so has each child, given with its table and column name.  Values of the parent and
    of all children are counted together in one grouping.  A value that many rows hold is counted before the
    shuffle, so it is one row there, and no join is needed.
    """
    none = [F.lit(0).alias(f"n{i}") for i in range(len(children))]
    rows = parent.toDF("value").select("value", F.lit(1).alias("known"), *none)
    for i, (_, _, child) in enumerate(children):
        rows = rows.union(child.toDF("value").select("value", F.lit(0), *none[:i], F.lit(1), *none[i + 1:]))
    values = rows.groupBy("value").agg(F.max("known").alias("known"), *(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(children))))
    orphan = F.col("value").isNotNull() & (F.col("known") == 0)

    def report(i: int, table: str, column: str):
        n = F.col(f"n{i}")
        return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        *(F.coalesce(total, F.lit(0).cast("bigint")).alias(name) for name, total in (
                            ("n_rows", F.sum(n)), ("n_null", F.sum(F.when(F.col("value").isNull(), n))),
                            ("n_orphans", F.sum(F.when(orphan, n))), ("n_orphan_values", F.count_if(orphan & (n > 0))))))

    return values.agg(F.array(*(report(i, table, column) for i, (table, column, _) in enumerate(children))).alias("all")).select(
        F.inline("all"))


def reference_audit_of(read: Callable[[str], DataFrame]) -> DataFrame:
    """:func:`audit_references` for all :data:`REFERENCES`; ``read`` gives a table by its name."""
    return functools.reduce(DataFrame.unionByName, (
        audit_references(read(parent).select(key), [(t, c, read(t).select(c)) for t, c in children])
        for (parent, key), children in REFERENCES.items()))


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reference_audit_of(lambda name: read_table(spark, folder, name))
