"""Data checks: application validation with quarantine, instalment status consistency,
shared identity documents and source-to-copy reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.credit import due_amount, repaid_amount
from ..sources.files import read_table
from .common import current_applications

# ------------------------------------------------------------------ instalment status
STATUS_ISSUES_SQL = """
WITH x AS (
  SELECT id, loan_id, repay_status, due_principal + due_interest AS due,
         repaid_principal + repaid_interest AS repaid FROM repay_plan_item)
SELECT id, loan_id, repay_status, issue FROM (
  SELECT *, CASE
    WHEN repay_status = 1 THEN CASE WHEN repaid <> due THEN 'paid_not_full' END
    WHEN repay_status = 2 THEN CASE WHEN NOT (repaid > 0 AND repaid < due) THEN 'partial_not_partial' END
    WHEN repay_status IN (0, 3) THEN CASE WHEN repaid > 0 THEN 'unpaid_with_payment' END
    ELSE 'unknown_status' END AS issue FROM x) WHERE issue IS NOT NULL
"""


def status_issues(items: DataFrame) -> DataFrame:
    """Instalments whose status code disagrees with their amounts, with the issue name."""
    s, due, paid = F.col("repay_status"), due_amount(), repaid_amount()
    issue = (F.when(s == 1, F.when(paid != due, "paid_not_full"))
             .when(s == 2, F.when(~((paid > 0) & (paid < due)), "partial_not_partial"))
             .when(s.isin(0, 3), F.when(paid > 0, "unpaid_with_payment"))
             .otherwise("unknown_status"))
    return (items.select("id", "loan_id", "repay_status", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def item_status_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return status_issues(read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ shared identities
SHARED_IDENTITY_SQL = """
SELECT id_card_md5, count(*) AS n_users, list(user_id ORDER BY user_id) AS user_ids
FROM user_det WHERE id_card_md5 IS NOT NULL GROUP BY id_card_md5 HAVING count(*) >= 2
"""


def shared_identities(users: DataFrame) -> DataFrame:
    """Identity documents held by two or more accounts, with those accounts' ids.

    Documents are counted first (partial aggregation), and only the rows of
    repeated documents are gathered into lists.
    """
    ids = users.select("id_card_md5", "user_id").where(F.col("id_card_md5").isNotNull())
    repeated = ids.groupBy("id_card_md5").agg(F.count("*").alias("n_users")).where("n_users >= 2")
    return (ids.join(repeated.select("id_card_md5"), "id_card_md5", "left_semi")
            .groupBy("id_card_md5")
            .agg(F.count("*").alias("n_users"), F.array_sort(F.collect_list("user_id")).alias("user_ids")))


def duplicate_identity_users(spark: SparkSession, folder: str) -> DataFrame:
    return shared_identities(read_table(spark, folder, "user_det"))


# ------------------------------------------------------------------ application rules
APPLICATION_RULES = ["amount_not_positive", "audit_before_apply", "bad_status", "missing_audit_time",
                     "term_not_positive", "unknown_channel", "unknown_product", "unknown_user"]

APPLICATION_CHECK_SQL = """
WITH cur AS (SELECT * FROM loan_apply
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
r AS (
  SELECT a.id, list_filter([
    CASE WHEN a.apply_amount <= 0 THEN 'amount_not_positive' END,
    CASE WHEN a.audit_time < a.apply_time THEN 'audit_before_apply' END,
    CASE WHEN a.apply_status NOT IN (0, 1, 2, 3) THEN 'bad_status' END,
    CASE WHEN a.apply_status IN (1, 2) AND a.audit_time IS NULL THEN 'missing_audit_time' END,
    CASE WHEN a.apply_term < 1 THEN 'term_not_positive' END,
    CASE WHEN a.channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM channel_info c WHERE c.id = a.channel_id)
         THEN 'unknown_channel' END,
    CASE WHEN a.product_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dict_product p WHERE p.product_code = a.product_code)
         THEN 'unknown_product' END,
    CASE WHEN a.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_det u WHERE u.user_id = a.user_id)
         THEN 'unknown_user' END], lambda x: x IS NOT NULL) AS reasons
  FROM cur a)
SELECT id, len(reasons) = 0 AS valid, reasons FROM r
"""


def check_applications(applications: DataFrame, products: DataFrame, users: DataFrame,
                       channels: DataFrame) -> DataFrame:
    """Application rows with ``valid`` and the sorted names of the rules they fail.

    Products, channels and users are joined by key as de-duplicated id lists.
    """
    known_products = products.select("product_code").distinct().withColumn("__p", F.lit(True))
    known_channels = channels.select(F.col("id").alias("channel_id")).distinct().withColumn("__c", F.lit(True))
    known_users = users.select("user_id").distinct().withColumn("__u", F.lit(True))
    a = (applications.join(known_products, "product_code", "left")
         .join(known_channels, "channel_id", "left")
         .join(known_users, "user_id", "left"))
    rules = {
        "amount_not_positive": F.col("apply_amount") <= 0,
        "audit_before_apply": F.col("audit_time") < F.col("apply_time"),
        "bad_status": ~F.col("apply_status").between(0, 3),
        "missing_audit_time": F.col("apply_status").isin(1, 2) & F.col("audit_time").isNull(),
        "term_not_positive": F.col("apply_term") < 1,
        "unknown_channel": F.col("channel_id").isNotNull() & F.col("__c").isNull(),
        "unknown_product": F.col("product_code").isNotNull() & F.col("__p").isNull(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("__u").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]))
    return (a.withColumn("reasons", F.array_sort(failed))
            .withColumn("valid", F.size("reasons") == 0)
            .drop("__p", "__c", "__u"))


def split_applications(checked: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Valid rows with the source columns, and failing rows with their reasons."""
    return (checked.where("valid").select(*columns),
            checked.where("NOT valid").select(*columns, "reasons"))


def check_result(checked: DataFrame) -> DataFrame:
    return checked.select("id", "valid", "reasons")


def quarantine_applications(spark: SparkSession, applications: DataFrame, products: DataFrame,
                            users: DataFrame, channels: DataFrame, database: str | None,
                            clean_name: str = "loan_apply_clean",
                            quarantine_name: str = "loan_apply_quarantine") -> DataFrame:
    """Check applications, write valid rows to ``clean_table`` and the rest with reasons
    to ``quarantine_table``; returns ``(id, valid, reasons)`` read back from both tables.

    The checked rows are written once to a staging table in the catalog and
    both outputs are cut from it, so the checks run once and a lost executor
    only repeats its own tasks.
    """
    from ..session import qualified
    from ..sources.sinks import overwrite_table

    clean_table, quarantine_table = qualified(database, clean_name), qualified(database, quarantine_name)
    staging = qualified(database, f"{clean_name}_checked")
    columns = applications.columns
    checked = check_applications(applications, products, users, channels)
    staged = overwrite_table(checked, staging)
    good, bad = split_applications(staged, columns)
    overwrite_table(good, clean_table)
    overwrite_table(bad, quarantine_table)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return (spark.table(clean_table).select("id", F.lit(True).alias("valid"),
                                            F.array().cast("array<string>").alias("reasons"))
            .unionByName(spark.table(quarantine_table).select("id", F.lit(False).alias("valid"), "reasons")))


def apply_validation_quarantine(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    from ..session import new_database

    db = database or new_database(spark, "quality")
    return quarantine_applications(
        spark, current_applications(read_table(spark, folder, "loan_apply")),
        read_table(spark, folder, "dict_product"), read_table(spark, folder, "user_det"),
        read_table(spark, folder, "channel_info"), db)
