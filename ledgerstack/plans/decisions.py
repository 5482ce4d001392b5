"""What was known about an applicant at the moment their application was decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.credit import MONEY, due_amount, repaid_amount, zero_money
from ..sources.files import read_table
from .common import current_applications

DECISION_FEATURES_SQL = """
WITH app AS (SELECT * FROM loan_apply QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
d AS (SELECT id, user_id, audit_time AS t FROM app WHERE audit_time IS NOT NULL),
a AS (SELECT d.id, count(*) AS n FROM d JOIN app o ON o.user_id = d.user_id AND o.id <> d.id AND o.apply_time < d.t
      GROUP BY d.id),
l AS (SELECT d.id, count(*) AS n, sum(l.loan_amount) AS lent
      FROM d JOIN loan_credit l ON l.user_id = d.user_id AND l.lend_time < d.t GROUP BY d.id),
o AS (SELECT d.id, sum(i.due_principal + i.due_interest) AS overdue
      FROM d JOIN loan_credit l ON l.user_id = d.user_id AND l.lend_time < d.t
      JOIN repay_plan_item i ON i.loan_id = l.id AND i.due_date < CAST(d.t AS DATE)
       AND (i.repaid_principal + i.repaid_interest < i.due_principal + i.due_interest
            OR i.repaid_time IS NULL OR i.repaid_time >= d.t) GROUP BY d.id),
r AS (SELECT d.id, c.total_debt, c.query_count
      FROM d JOIN app o ON o.user_id = d.user_id JOIN loan_apply_credit_report c ON c.apply_id = o.id AND c.created_at < d.t
      QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY c.report_time DESC, c.id DESC) = 1)
SELECT d.id, coalesce(a.n, 0) AS n_applications, coalesce(l.n, 0) AS n_loans,
       CAST(coalesce(l.lent, 0) AS DECIMAL(22,2)) AS lent_amount,
       CAST(coalesce(o.overdue, 0) AS DECIMAL(22,2)) AS overdue_amount, r.total_debt, r.query_count
FROM d LEFT JOIN a ON a.id = d.id LEFT JOIN l ON l.id = d.id LEFT JOIN o ON o.id = d.id LEFT JOIN r ON r.id = d.id
"""

# What happens first at equal times: an instalment is overdue from the start of a day on, that moment included;
# everything else counts for later decisions only.
_OVERDUE, _DECISION, _AFTER = 0, 1, 2


def _arrears(loans: DataFrame, items: DataFrame) -> DataFrame:
    """Events that raise a borrower's overdue amount when an instalment is missed and lower it when it is paid.

    Instalments paid on time have none, so they are left out before the join with loans.
    """
    next_day = F.date_add("due_date", 1).cast("timestamp_ntz")
    paid = F.when(repaid_amount() >= due_amount(), F.col("repaid_time"))
    late = items.where(paid.isNull() | (paid >= next_day)).select(
        F.col("loan_id").alias("id"), due_amount().alias("due"), next_day.alias("missed"), paid.alias("paid"))
    # A loan is known only after it was lent, however early its instalments were due.
    opened = F.greatest(F.struct(F.col("missed").alias("at"), F.lit(_OVERDUE).alias("turn")),
                        F.struct(F.col("lend_time").alias("at"), F.lit(_AFTER).alias("turn")))
    closed = F.struct(F.col("paid").alias("at"), F.lit(_AFTER).alias("turn"))
    spans = late.join(loans.select("id", "user_id", "lend_time"), "id").select(
        "user_id", "due", "paid", opened.alias("opened"), closed.alias("closed"))
    changes = F.array(F.struct("opened.*", F.col("due").alias("overdue")),
                      F.struct("closed.*", (-F.col("due")).alias("overdue")))
    return (spans.where(F.col("paid").isNull() | (F.col("opened") < F.col("closed")))
            .select("user_id", F.explode(changes).alias("change")).select("user_id", "change.*")
            .where(F.col("at").isNotNull()))


def features_at_decision(applications: DataFrame, loans: DataFrame, items: DataFrame, reports: DataFrame) -> DataFrame:
    """Per decided application: earlier applications, loans, arrears and the newest credit report of its user.

    Nothing from the moment of the decision or later counts, so a model may learn from these figures.
    ``applications`` holds one row per id.  Everything that ever changed a figure becomes an event; events and
    decisions of a user are then read once in time order with running totals, instead of joining each
    decision with all that came before it.  A late instalment is two events: missed and paid.
    """
    person = applications.select(F.col("id").alias("apply_id"), "user_id")
    known = reports.join(person, "apply_id").select(
        "user_id", F.col("created_at").alias("at"), F.lit(_AFTER).alias("turn"),
        F.struct("report_time", "id", "total_debt", "query_count").alias("report"))
    applied = applications.select("user_id", F.col("apply_time").alias("at"), F.lit(_AFTER).alias("turn"),
                                  F.lit(1).alias("applied"))
    lent = loans.select("user_id", F.col("lend_time").alias("at"), F.lit(_AFTER).alias("turn"), F.lit(1).alias("loan"),
                        F.col("loan_amount").alias("lent"))
    decided = applications.where(F.col("audit_time").isNotNull()).select(
        "user_id", F.col("audit_time").alias("at"), F.lit(_DECISION).alias("turn"), F.col("id"),
        F.when(F.col("apply_time") < F.col("audit_time"), 1).otherwise(0).alias("own"))
    events = decided
    for more in (applied, lent, _arrears(loans, items), known):
        events = events.unionByName(more, allowMissingColumns=True)
    before = Window.partitionBy("user_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("bigint")
    totals = events.select("id", "own", *(F.sum(c).over(before).alias(c) for c in ("applied", "loan", "lent", "overdue")),
                           F.max("report").over(before).alias("report"))
    return totals.where(F.col("id").isNotNull()).select(
        "id", (F.coalesce("applied", zero) - F.col("own")).alias("n_applications"),
        F.coalesce("loan", zero).alias("n_loans"),
        F.coalesce(F.col("lent").cast(MONEY), zero_money()).alias("lent_amount"),
        F.coalesce(F.col("overdue").cast(MONEY), zero_money()).alias("overdue_amount"),
        "report.total_debt", "report.query_count")


def decision_features(spark: SparkSession, folder: str) -> DataFrame:
    return features_at_decision(current_applications(read_table(spark, folder, "loan_apply")),
                                read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"),
                                read_table(spark, folder, "loan_apply_credit_report"))
