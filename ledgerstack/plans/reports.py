"""Report (ADS) tables and other lending summaries.

Every report pre-aggregates the large fact tables on the map side before any
shuffle (``groupBy`` partial aggregation), so a hot product, channel or month
never funnels the raw rows into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.credit import (DPD_BUCKETS, MONEY, REPORT_DATE, days_past_due, dpd_bucket,
                                due_amount, is_overdue, money_sum, repaid_amount, unpaid_amount,
                                zero_money)
from ..functions.dates import month_key, quarter_desc
from ..sources.files import read_table
from .common import city_places_from, current_applications, loans_with_place

# ------------------------------------------------------------------ applications
APPLY_MONTH_SUMMARY_SQL = """
WITH cur AS (SELECT * FROM loan_apply
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT strftime(apply_time, '%Y-%m') AS apply_month,
       count(DISTINCT id) AS n_applications,
       count(DISTINCT user_id) AS n_applicants,
       CAST(sum(apply_amount) AS DECIMAL(22,2)) AS apply_amount
FROM cur GROUP BY 1
"""


def apply_month_summary(applications: DataFrame) -> DataFrame:
    """Applications, distinct applicants and amount applied for, per month of application.

    ``applications`` holds one row per id (newest version), so counting rows
    counts distinct ids and only the applicants need a distinct count.
    """
    return (applications.groupBy(month_key("apply_time").alias("apply_month"))
            .agg(F.count("*").alias("n_applications"),
                 F.count_distinct("user_id").alias("n_applicants"),
                 money_sum(F.col("apply_amount")).alias("apply_amount")))


def ads_apply_sum(spark: SparkSession, folder: str) -> DataFrame:
    return apply_month_summary(current_applications(read_table(spark, folder, "loan_apply")))


MANAGER_PASS_SQL = """
WITH cur AS (SELECT * FROM loan_apply
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT a.manager_id, m.manager_name, count(*) AS n_applications,
       sum(CASE WHEN apply_status = 1 THEN 1 ELSE 0 END) AS n_approved,
       sum(CASE WHEN apply_status = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS approval_rate
FROM cur a LEFT JOIN com_manager_info m ON m.id = a.manager_id
WHERE a.manager_id IS NOT NULL
GROUP BY a.manager_id, m.manager_name
"""


def manager_pass_rate(applications: DataFrame, managers: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate per account manager (NULL manager left out)."""
    per = (applications.where(F.col("manager_id").isNotNull())
           .groupBy("manager_id")
           .agg(F.count("*").alias("n_applications"),
                F.count(F.when(F.col("apply_status") == 1, 1)).alias("n_approved")))
    names = managers.select(F.col("id").alias("manager_id"), "manager_name")
    return (per.join(names, "manager_id", "left")
            .select("manager_id", "manager_name", "n_applications", "n_approved",
                    (F.col("n_approved") / F.col("n_applications")).cast("double").alias("approval_rate")))


def ads_loan_manager_pass(spark: SparkSession, folder: str) -> DataFrame:
    return manager_pass_rate(current_applications(read_table(spark, folder, "loan_apply")),
                             read_table(spark, folder, "com_manager_info"))


# ------------------------------------------------------------------ lending by place
LENT_BY_PLACE_SQL = """
WITH cur AS (SELECT * FROM loan_apply
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
prov AS (SELECT * FROM dict_provinces
         QUALIFY row_number() OVER (PARTITION BY province_code ORDER BY id) = 1),
city AS (SELECT * FROM dict_citys
         QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY id) = 1),
placed AS (
  SELECT l.*, p.province_code AS pcode, p.province_name, p.region_name
  FROM loan_credit l LEFT JOIN cur a ON a.id = l.apply_id
  LEFT JOIN city c ON c.city_code = a.city_code
  LEFT JOIN prov p ON p.province_code = c.province_code)
SELECT concat(year(lend_time), '-Q', quarter(lend_time)) AS quarter_desc,
       pcode AS province_code, province_name, region_name,
       count(*) AS n_loans, CAST(sum(loan_amount) AS DECIMAL(22,2)) AS lent_amount
FROM placed GROUP BY 1, 2, 3, 4
"""


def _placed_loans(spark: SparkSession, folder: str) -> DataFrame:
    loans = read_table(spark, folder, "loan_credit")
    apps = current_applications(read_table(spark, folder, "loan_apply"))
    return loans_with_place(loans, apps, city_places_from(spark, folder))


def lent_by_quarter_and_place(placed: DataFrame) -> DataFrame:
    """Loans and amount lent per quarter and province of the borrower's application city.

    Province and region names depend only on the province code (the lookup is
    de-duplicated by code), so grouping by them as well keeps one row per code
    while the aggregation stays a hash aggregation.
    """
    return (placed.groupBy(quarter_desc("lend_time").alias("quarter_desc"), "province_code",
                           "province_name", "region_name")
            .agg(F.count("*").alias("n_loans"), money_sum(F.col("loan_amount")).alias("lent_amount")))


def ads_lent_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lent_by_quarter_and_place(_placed_loans(spark, folder))


REGION_ROLLUP_SQL = LENT_BY_PLACE_SQL.split("SELECT concat(year")[0] + """
SELECT CASE grouping(region_name, pcode) WHEN 0 THEN 'province' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region_name, pcode AS province_code,
       CASE WHEN grouping(pcode) = 0 THEN max(province_name) END AS province_name,
       count(*) AS n_loans, CAST(sum(loan_amount) AS DECIMAL(22,2)) AS lent_amount
FROM placed GROUP BY ROLLUP (region_name, pcode)
"""


def lent_rollup_by_region(placed: DataFrame) -> DataFrame:
    """Amount lent per province, subtotals per region and a grand total.

    Loans are first summed per province (hash aggregation on the map side);
    the rollup then runs over one row per province instead of one per loan.
    """
    per = (placed.groupBy("region_name", "province_code", "province_name")
           .agg(F.count("*").alias("n"), F.sum("loan_amount").alias("amt")))
    g = F.grouping_id("region_name", "province_code")
    return (per.rollup("region_name", "province_code")
            .agg(g.alias("__g"), F.max("province_name").alias("__pname"),
                 F.sum("n").cast("bigint").alias("n_loans"), F.sum("amt").cast(MONEY).alias("lent_amount"))
            .select(F.when(F.col("__g") == 0, "province").when(F.col("__g") == 1, "region")
                    .otherwise("total").alias("level"),
                    "region_name", "province_code",
                    F.when(F.col("__g") == 0, F.col("__pname")).alias("province_name"),
                    "n_loans", "lent_amount"))


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return lent_rollup_by_region(_placed_loans(spark, folder))


# ------------------------------------------------------------------ lending by quarter
LENT_BY_QUARTER_SQL = """
SELECT concat(year(lend_time), '-Q', quarter(lend_time)) AS quarter_desc,
       count(*) AS n_loans, CAST(sum(loan_amount) AS DECIMAL(22,2)) AS lent_amount
FROM loan_credit GROUP BY 1
"""


def lent_by_calendar_quarter(loans: DataFrame) -> DataFrame:
    """Loans and amount lent per quarter, labelled as in the calendar dimension."""
    return (loans.groupBy(quarter_desc("lend_time").alias("quarter_desc"))
            .agg(F.count("*").alias("n_loans"), money_sum(F.col("loan_amount")).alias("lent_amount")))


def lent_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return lent_by_calendar_quarter(read_table(spark, folder, "loan_credit"))


# ------------------------------------------------------------------ channel costs
CHANNEL_COST_SQL = """
WITH l AS (SELECT channel_id, strftime(lend_time, '%Y-%m') AS lend_month, count(DISTINCT user_id) AS n_borrowers,
                  count(*) AS n_loans, sum(loan_amount) AS lent FROM loan_credit GROUP BY 1, 2),
f AS (SELECT l.*, c.name, n_borrowers * coalesce(c.channel_cus_fee, 0) AS customer_fee,
             n_loans * coalesce(c.channel_perf_fee, 0) AS performance_fee
      FROM l LEFT JOIN channel_info c ON c.id = l.channel_id)
SELECT channel_id, lend_month, name AS channel_name, n_borrowers, n_loans, CAST(lent AS DECIMAL(22,2)) AS lent_amount,
       CAST(customer_fee AS DECIMAL(22,2)) AS customer_fee, CAST(performance_fee AS DECIMAL(22,2)) AS performance_fee,
       CAST(customer_fee + performance_fee AS DECIMAL(22,2)) AS total_fee,
       (customer_fee + performance_fee)::DOUBLE / nullif(lent::DOUBLE, 0) AS cost_ratio
FROM f
"""


def channel_costs(loans: DataFrame, channels: DataFrame) -> DataFrame:
    """Fees owed to each channel per lending month, against the amount it lent.

    A channel is paid its customer fee once per borrower and month and its performance fee for every loan,
    both as ``channels`` has them now.  Missing fees count as 0; loans without a channel are a group.
    """
    lent = (loans.groupBy("channel_id", month_key("lend_time").alias("lend_month"))
            .agg(F.count_distinct("user_id").alias("n_borrowers"), F.count("*").alias("n_loans"),
                 money_sum(F.col("loan_amount")).alias("lent_amount")))
    fees = channels.select(F.col("id").alias("channel_id"), F.col("name").alias("channel_name"),
                           "channel_cus_fee", "channel_perf_fee")

    def owed(fee: str, times: str) -> Column:
        return (F.coalesce(fee, F.lit(0)) * F.col(times)).cast(MONEY).alias(fee)

    return (lent.join(fees, "channel_id", "left")
            .withColumns({"customer_fee": owed("channel_cus_fee", "n_borrowers"),
                          "performance_fee": owed("channel_perf_fee", "n_loans")})
            .withColumn("total_fee", (F.col("customer_fee") + F.col("performance_fee")).cast(MONEY))
            .select("channel_id", "lend_month", "channel_name", "n_borrowers", "n_loans", "lent_amount",
                    "customer_fee", "performance_fee", "total_fee",
                    (F.col("total_fee").cast("double") / F.nullif(F.col("lent_amount").cast("double"), F.lit(0.0)))
                    .alias("cost_ratio")))


def channel_cost_report(spark: SparkSession, folder: str) -> DataFrame:
    return channel_costs(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "channel_info"))


# ------------------------------------------------------------------ instalments
REPAY_MONTH_SQL = """
SELECT strftime(due_date, '%Y-%m') AS due_month, count(*) AS n_instalments,
       CAST(sum(due_principal + due_interest) AS DECIMAL(22,2)) AS due_amount,
       CAST(sum(repaid_principal + repaid_interest) AS DECIMAL(22,2)) AS repaid_amount
FROM repay_plan_item GROUP BY 1
"""


def repay_by_due_month(items: DataFrame) -> DataFrame:
    """Instalments, amount due and amount repaid per month of due date."""
    return (items.groupBy(month_key("due_date").alias("due_month"))
            .agg(F.count("*").alias("n_instalments"), money_sum(due_amount()).alias("due_amount"),
                 money_sum(repaid_amount()).alias("repaid_amount")))


def ads_repay_sum(spark: SparkSession, folder: str) -> DataFrame:
    return repay_by_due_month(read_table(spark, folder, "repay_plan_item"))


REPAID_RATIO_SQL = """
SELECT strftime(due_date, '%Y-%m') AS due_month,
       CAST(sum(due_principal + due_interest) AS DECIMAL(22,2)) AS due_amount,
       CAST(sum(repaid_principal + repaid_interest) AS DECIMAL(22,2)) AS repaid_amount,
       CASE WHEN sum(due_principal + due_interest) = 0 THEN NULL
            ELSE sum(repaid_principal + repaid_interest)::DOUBLE / sum(due_principal + due_interest)::DOUBLE END
         AS repaid_ratio
FROM repay_plan_item WHERE due_date <= DATE '2024-09-30' GROUP BY 1
"""


def repaid_ratio_by_due_month(items: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Share of the amount due that was repaid, per due month up to ``as_of``."""
    per = (items.where(F.col("due_date") <= F.lit(as_of))
           .groupBy(month_key("due_date").alias("due_month"))
           .agg(money_sum(due_amount()).alias("due_amount"),
                money_sum(repaid_amount()).alias("repaid_amount")))
    return per.withColumn("repaid_ratio", F.when(
        F.col("due_amount") != 0,
        F.col("repaid_amount").cast("double") / F.col("due_amount").cast("double")))


def ads_repay_sum_bl(spark: SparkSession, folder: str) -> DataFrame:
    return repaid_ratio_by_due_month(read_table(spark, folder, "repay_plan_item"))


_BUCKETS_SQL = """
WITH b(bucket) AS (VALUES ('1-30'), ('31-60'), ('61-90'), ('90+')),
od AS (
  SELECT loan_id, (due_principal + due_interest) - (repaid_principal + repaid_interest) AS unpaid,
         CASE WHEN DATE '2024-09-30' - due_date <= 30 THEN '1-30'
              WHEN DATE '2024-09-30' - due_date <= 60 THEN '31-60'
              WHEN DATE '2024-09-30' - due_date <= 90 THEN '61-90' ELSE '90+' END AS bucket
  FROM repay_plan_item
  WHERE due_date < DATE '2024-09-30'
    AND (due_principal + due_interest) - (repaid_principal + repaid_interest) > 0)
"""
OVERDUE_AMOUNT_SQL = _BUCKETS_SQL + """
SELECT b.bucket, CAST(coalesce(sum(od.unpaid), 0) AS DECIMAL(22,2)) AS overdue_amount
FROM b LEFT JOIN od ON od.bucket = b.bucket GROUP BY b.bucket
"""
OVERDUE_COUNTS_SQL = _BUCKETS_SQL + """
SELECT b.bucket, count(od.loan_id) AS n_instalments, count(DISTINCT od.loan_id) AS n_loans
FROM b LEFT JOIN od ON od.bucket = b.bucket GROUP BY b.bucket
"""


def _overdue(items: DataFrame, as_of: _dt.date) -> DataFrame:
    return (items.where(is_overdue(as_of))
            .select("loan_id", unpaid_amount().alias("unpaid"),
                    dpd_bucket(days_past_due(as_of)).alias("bucket")))


def _all_buckets(spark: SparkSession, per_bucket: DataFrame, defaults: dict) -> DataFrame:
    labels = spark.range(1).select(F.explode(F.array(*[F.lit(b) for b in DPD_BUCKETS])).alias("bucket"))
    # One row per bucket at most.
    out = labels.join(F.broadcast(per_bucket), "bucket", "left")
    return out.select("bucket", *[F.coalesce(F.col(c), v).alias(c) for c, v in defaults.items()])


def overdue_amount_by_bucket(spark: SparkSession, items: DataFrame,
                             as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Unpaid overdue amount per days-past-due bucket at ``as_of``; always four rows."""
    per = _overdue(items, as_of).groupBy("bucket").agg(money_sum(F.col("unpaid")).alias("overdue_amount"))
    return _all_buckets(spark, per, {"overdue_amount": zero_money()})


def ads_repay_sum_overdue_amt(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_amount_by_bucket(spark, read_table(spark, folder, "repay_plan_item"))


def overdue_counts_by_bucket(spark: SparkSession, items: DataFrame,
                             as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Overdue instalments and distinct loans per days-past-due bucket; always four rows.

    Instalments are first counted per (bucket, loan), so the distinct count is a
    second partial aggregation rather than a set held per bucket.
    """
    per_loan = _overdue(items, as_of).groupBy("bucket", "loan_id").agg(F.count("*").alias("n"))
    per = per_loan.groupBy("bucket").agg(F.sum("n").cast("bigint").alias("n_instalments"),
                                         F.count("*").cast("bigint").alias("n_loans"))
    return _all_buckets(spark, per, {"n_instalments": F.lit(0).cast("bigint"),
                                     "n_loans": F.lit(0).cast("bigint")})


def ads_repay_sum_overdue_nums(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_counts_by_bucket(spark, read_table(spark, folder, "repay_plan_item"))


CASHFLOW_FORECAST_SQL = """
SELECT strftime(due_date, '%Y-%m') AS due_month, count(*) AS n_instalments,
       CAST(sum(due_principal - repaid_principal) AS DECIMAL(22,2)) AS expected_principal,
       CAST(sum(due_interest - repaid_interest) AS DECIMAL(22,2)) AS expected_interest
FROM repay_plan_item
WHERE due_date > DATE '2024-09-30'
  AND (due_principal + due_interest) - (repaid_principal + repaid_interest) > 0
GROUP BY 1
"""


def expected_repayments(items: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Expected future repayments per due month from instalments not yet due and not fully paid."""
    return (items.where((F.col("due_date") > F.lit(as_of)) & (unpaid_amount() > 0))
            .groupBy(month_key("due_date").alias("due_month"))
            .agg(F.count("*").alias("n_instalments"),
                 money_sum(F.col("due_principal") - F.col("repaid_principal")).alias("expected_principal"),
                 money_sum(F.col("due_interest") - F.col("repaid_interest")).alias("expected_interest")))


def cashflow_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return expected_repayments(read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ funnels and rankings
APPROVAL_FUNNEL_SQL = """
WITH cur AS (SELECT * FROM loan_apply
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
lent AS (SELECT apply_id, sum(loan_amount) AS amt FROM loan_credit GROUP BY apply_id)
SELECT a.channel_id, strftime(a.apply_time, '%Y-%m') AS apply_month, count(*) AS n_applications,
       sum(CASE WHEN a.apply_status = 1 THEN 1 ELSE 0 END) AS n_approved,
       count(l.apply_id) AS n_lent,
       CAST(coalesce(sum(l.amt), 0) AS DECIMAL(22,2)) AS lent_amount
FROM cur a LEFT JOIN lent l ON l.apply_id = a.id
GROUP BY 1, 2
"""


def approval_funnel(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Applications, approvals and loans lent per channel and month of application."""
    lent = (loans.groupBy("apply_id").agg(F.sum("loan_amount").alias("amt"))
            .withColumnRenamed("apply_id", "id"))
    return (applications.select("id", "channel_id", "apply_time", "apply_status")
            .join(lent, "id", "left")
            .groupBy("channel_id", month_key("apply_time").alias("apply_month"))
            .agg(F.count("*").alias("n_applications"),
                 F.count(F.when(F.col("apply_status") == 1, 1)).alias("n_approved"),
                 F.count("amt").alias("n_lent"),
                 F.coalesce(money_sum(F.col("amt")), zero_money()).alias("lent_amount")))


def approval_funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return approval_funnel(current_applications(read_table(spark, folder, "loan_apply")),
                           read_table(spark, folder, "loan_credit"))


MANAGER_TOP_K_SQL = """
WITH per AS (
  SELECT strftime(lend_time, '%Y-%m') AS lend_month, manager_id,
         CAST(sum(loan_amount) AS DECIMAL(22,2)) AS lent_amount, count(*) AS n_loans
  FROM loan_credit WHERE manager_id IS NOT NULL GROUP BY 1, 2)
SELECT lend_month, CAST(rank AS INTEGER) AS rank, manager_id, lent_amount, n_loans FROM (
  SELECT *, row_number() OVER (PARTITION BY lend_month ORDER BY lent_amount DESC, manager_id) AS rank
  FROM per) WHERE rank <= 10
"""


def top_managers_by_month(loans: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` managers per lending month by amount lent (ties: smaller manager id)."""
    per = (loans.where(F.col("manager_id").isNotNull())
           .groupBy(month_key("lend_time").alias("lend_month"), "manager_id")
           .agg(money_sum(F.col("loan_amount")).alias("lent_amount"), F.count("*").alias("n_loans")))
    w = Window.partitionBy("lend_month").orderBy(F.col("lent_amount").desc(), F.col("manager_id"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("lend_month", "rank", "manager_id", "lent_amount", "n_loans"))


def manager_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return top_managers_by_month(read_table(spark, folder, "loan_credit"))


REPEAT_BORROWERS_SQL = """
WITH u AS (SELECT user_id, min(lend_time) AS first_lend, count(*) AS n FROM loan_credit GROUP BY user_id)
SELECT concat(year(first_lend), '-Q', quarter(first_lend)) AS first_quarter,
       count(*) AS n_borrowers, sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS n_repeat,
       sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS repeat_rate
FROM u GROUP BY 1
"""


def repeat_borrower_rate(loans: DataFrame) -> DataFrame:
    """Share of borrowers with two or more loans, by quarter of their first loan."""
    per_user = loans.groupBy("user_id").agg(F.min("lend_time").alias("first_lend"), F.count("*").alias("n"))
    return (per_user.groupBy(quarter_desc("first_lend").alias("first_quarter"))
            .agg(F.count("*").alias("n_borrowers"), F.count(F.when(F.col("n") >= 2, 1)).alias("n_repeat"))
            .withColumn("repeat_rate", (F.col("n_repeat") / F.col("n_borrowers")).cast("double")))


def repeat_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_borrower_rate(read_table(spark, folder, "loan_credit"))


# ------------------------------------------------------------------ approximate statistics
# Relative standard deviation of the distinct-count sketch; 1% keeps every
# monthly estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def distinct_applicants_by_month(loan_apply: DataFrame) -> DataFrame:
    """Estimated distinct applicants per month of application (HyperLogLog++ sketch)."""
    return (loan_apply.groupBy(month_key("apply_time").alias("apply_month"))
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("applicants_est")))


def distinct_borrowers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_applicants_by_month(read_table(spark, folder, "loan_apply"))


def loan_amount_percentiles(loans: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of loan amount per product."""
    q = F.percentile_approx(F.col("loan_amount").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return (loans.groupBy("product_code").agg(F.count("*").alias("n_loans"), q.alias("q"))
            .select("product_code", "n_loans", F.col("q")[0].alias("p50_amount"),
                    F.col("q")[1].alias("p95_amount")))


def loan_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return loan_amount_percentiles(read_table(spark, folder, "loan_credit"))


def latency_percentiles(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of hours from application to lending, per product."""
    apps = applications.select(F.col("id").alias("apply_id"), "apply_time")
    hours = (F.timestamp_diff("MICROSECOND", F.col("apply_time"), F.col("lend_time")).cast("double")
             / F.lit(3_600_000_000.0))
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (loans.select("apply_id", "product_code", "lend_time").join(apps, "apply_id", "left")
            .groupBy("product_code").agg(F.count("*").alias("n_loans"), q.alias("q"))
            .select("product_code", "n_loans", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours")))


def apply_to_lend_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return latency_percentiles(read_table(spark, folder, "loan_credit"),
                               current_applications(read_table(spark, folder, "loan_apply")))
