"""Credit analytics over loans and their instalment schedules.

Instalments are the largest table.  Every query here first reduces them per
loan with partial aggregation, so the join with
loans carries at most a bounded number of rows per loan: never more than the
number of month ends in the report window, a parameter, whatever the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.credit import (DELINQUENCY_STATES, MONEY, REPORT_DATE, days_past_due,
                                delinquency_bucket, due_amount, is_overdue, money_sum,
                                repaid_amount, unpaid_amount, zero_money)
from ..functions.dates import month_key
from ..session import checkpoint_dir
from ..sources.files import read_table
from .common import current_applications

# ------------------------------------------------------------------ delinquency snapshot
LOAN_DPD_SQL = """
WITH i AS (
  SELECT loan_id,
         sum(due_principal - repaid_principal) AS outstanding,
         sum(CASE WHEN due_date < DATE '2024-09-30'
                   AND (due_principal + due_interest) - (repaid_principal + repaid_interest) > 0
                  THEN (due_principal + due_interest) - (repaid_principal + repaid_interest) END) AS overdue,
         max(CASE WHEN due_date < DATE '2024-09-30'
                   AND (due_principal + due_interest) - (repaid_principal + repaid_interest) > 0
                  THEN DATE '2024-09-30' - due_date END) AS dpd
  FROM repay_plan_item GROUP BY loan_id)
SELECT l.id AS loan_id,
       CAST(coalesce(i.outstanding, 0) AS DECIMAL(22,2)) AS outstanding_principal,
       CAST(coalesce(i.overdue, 0) AS DECIMAL(22,2)) AS overdue_amount,
       CAST(coalesce(i.dpd, 0) AS INTEGER) AS dpd,
       CASE WHEN coalesce(i.dpd, 0) = 0 THEN 'current' WHEN i.dpd <= 30 THEN '1-30'
            WHEN i.dpd <= 60 THEN '31-60' WHEN i.dpd <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM loan_credit l LEFT JOIN i ON i.loan_id = l.id
"""


def _per_loan_position(items: DataFrame, as_of: _dt.date) -> DataFrame:
    od = is_overdue(as_of)
    return (items.groupBy("loan_id")
            .agg(F.sum(F.col("due_principal") - F.col("repaid_principal")).alias("outstanding"),
                 F.sum(F.when(od, unpaid_amount())).alias("overdue"),
                 F.max(F.when(od, days_past_due(as_of))).alias("dpd")))


def delinquency_snapshot(loans: DataFrame, items: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Outstanding principal, overdue amount, days past due and bucket of every loan at ``as_of``."""
    pos = _per_loan_position(items, as_of).withColumnRenamed("loan_id", "id")
    dpd = F.coalesce(F.col("dpd"), F.lit(0)).cast("int")
    return (loans.select("id").join(pos, "id", "left")
            .select(F.col("id").alias("loan_id"),
                    F.coalesce(F.col("outstanding").cast(MONEY), zero_money()).alias("outstanding_principal"),
                    F.coalesce(F.col("overdue").cast(MONEY), zero_money()).alias("overdue_amount"),
                    dpd.alias("dpd"), delinquency_bucket(dpd).alias("bucket")))


def loan_dpd_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return delinquency_snapshot(read_table(spark, folder, "loan_credit"),
                                read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ customer profile
CUSTOMER_PROFILE_SQL = """
WITH cur AS (SELECT * FROM loan_apply
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
a AS (SELECT user_id, count(DISTINCT id) AS n_app, sum(CASE WHEN apply_status = 1 THEN 1 ELSE 0 END) AS n_ok,
             max(apply_time) AS last_apply FROM cur GROUP BY user_id),
l AS (SELECT user_id, count(*) AS n_loans, sum(loan_amount) AS lent FROM loan_credit GROUP BY user_id),
i AS (SELECT user_id, sum(due_principal - repaid_principal) AS outstanding,
             max(CASE WHEN due_date < DATE '2024-09-30'
                       AND repaid_principal + repaid_interest < due_principal + due_interest
                      THEN DATE '2024-09-30' - due_date END) AS dpd
      FROM repay_plan_item GROUP BY user_id)
SELECT u.user_id, coalesce(a.n_app, 0) AS n_applications, coalesce(a.n_ok, 0) AS n_approved,
       coalesce(l.n_loans, 0) AS n_loans, CAST(coalesce(l.lent, 0) AS DECIMAL(22,2)) AS total_lent,
       CAST(coalesce(i.outstanding, 0) AS DECIMAL(22,2)) AS outstanding_principal,
       CAST(coalesce(i.dpd, 0) AS INTEGER) AS max_dpd, a.last_apply AS last_apply_time
FROM user_det u LEFT JOIN a ON a.user_id = u.user_id LEFT JOIN l ON l.user_id = u.user_id
LEFT JOIN i ON i.user_id = u.user_id
"""


def customer_profile(users: DataFrame, applications: DataFrame, loans: DataFrame, items: DataFrame,
                     as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """One row per borrower with application, loan, balance and delinquency figures.

    ``applications`` holds one row per id (newest version).  Each fact table is
    summed per user before the joins, so every join is one-to-one on ``user_id``.
    """
    a = (applications.groupBy("user_id")
         .agg(F.count("*").alias("n_applications"),
              F.count(F.when(F.col("apply_status") == 1, 1)).alias("n_approved"),
              F.max("apply_time").alias("last_apply_time")))
    lo = loans.groupBy("user_id").agg(F.count("*").alias("n_loans"), F.sum("loan_amount").alias("lent"))
    i = (items.groupBy("user_id")
         .agg(F.sum(F.col("due_principal") - F.col("repaid_principal")).alias("outstanding"),
              F.max(F.when((F.col("due_date") < F.lit(as_of)) & (repaid_amount() < due_amount()),
                           days_past_due(as_of))).alias("dpd")))
    zero = F.lit(0).cast("bigint")
    return (users.select("user_id").join(a, "user_id", "left").join(lo, "user_id", "left")
            .join(i, "user_id", "left")
            .select("user_id", F.coalesce("n_applications", zero).alias("n_applications"),
                    F.coalesce("n_approved", zero).alias("n_approved"),
                    F.coalesce("n_loans", zero).alias("n_loans"),
                    F.coalesce(F.col("lent").cast(MONEY), zero_money()).alias("total_lent"),
                    F.coalesce(F.col("outstanding").cast(MONEY), zero_money()).alias("outstanding_principal"),
                    F.coalesce(F.col("dpd"), F.lit(0)).cast("int").alias("max_dpd"),
                    "last_apply_time"))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    return customer_profile(read_table(spark, folder, "user_det"),
                            current_applications(read_table(spark, folder, "loan_apply")),
                            read_table(spark, folder, "loan_credit"),
                            read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ schedule check
SCHEDULE_CHECK_SQL = """
WITH i AS (SELECT loan_id, count(*) AS n, count(DISTINCT period_no) AS nd, min(period_no) AS lo,
                  max(period_no) AS hi, sum(due_principal) AS sp FROM repay_plan_item GROUP BY loan_id)
SELECT l.id AS loan_id, l.term_months, coalesce(i.n, 0) AS n_items,
       CAST(coalesce(i.sp, 0) AS DECIMAL(22,2)) AS scheduled_principal, l.loan_amount,
       coalesce(i.n, 0) = l.term_months
         AND (coalesce(i.n, 0) = 0 OR (i.nd = l.term_months AND i.lo = 1 AND i.hi = l.term_months))
         AND coalesce(i.sp, 0) = l.loan_amount AS ok
FROM loan_credit l LEFT JOIN i ON i.loan_id = l.id
"""


def schedule_check(loans: DataFrame, items: DataFrame) -> DataFrame:
    """Each loan's schedule against the loan: periods 1..term once each, principal equal to the amount."""
    per = (items.groupBy("loan_id")
           .agg(F.count("*").alias("n"), F.size(F.collect_set("period_no")).alias("nd"),
                F.min("period_no").alias("lo"), F.max("period_no").alias("hi"),
                F.sum("due_principal").alias("sp"))
           .withColumnRenamed("loan_id", "id"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    sp = F.coalesce(F.col("sp").cast(MONEY), zero_money())
    term = F.col("term_months")
    periods_ok = (n == 0) | ((F.col("nd") == term) & (F.col("lo") == 1) & (F.col("hi") == term))
    return (loans.select("id", "term_months", "loan_amount").join(per, "id", "left")
            .select(F.col("id").alias("loan_id"), "term_months", n.alias("n_items"),
                    sp.alias("scheduled_principal"), "loan_amount",
                    ((n == term) & periods_ok & (sp == F.col("loan_amount"))).alias("ok")))


def schedule_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return schedule_check(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ month-end helpers
FIRST_MONTH_END = _dt.date(2023, 1, 31)


def _month_index(col: Column, first: _dt.date) -> Column:
    """Months from ``first``'s month to the month of ``col`` (month-end number of that month)."""
    return (F.year(col) * 12 + F.month(col)) - F.lit(first.year * 12 + first.month)


def _month_end(idx: Column, first: _dt.date) -> Column:
    return F.last_day(F.add_months(F.lit(first.replace(day=1)), idx))


def _n_month_ends(first: _dt.date, last: _dt.date) -> int:
    return (last.year * 12 + last.month) - (first.year * 12 + first.month) + 1


# ------------------------------------------------------------------ balances
def month_end_balances(loans: DataFrame, items: DataFrame, first: _dt.date = FIRST_MONTH_END,
                       last: _dt.date = REPORT_DATE) -> DataFrame:
    """Outstanding principal and active loans at each month end from ``first`` to ``last``.

    One grouping gathers the repayments of each loan, at most one per instalment; the loan then
    expands to the month ends it was on book, each with what was left of it.
    """
    k = _n_month_ends(first, last)
    paid_idx = F.greatest(_month_index(F.to_date("repaid_time"), first), F.lit(0))
    repaid = (items.where(F.col("repaid_time").isNotNull() & (F.to_date("repaid_time") <= F.lit(last)))
              .groupBy("loan_id").agg(F.collect_list(F.struct(paid_idx.alias("idx"), F.col("repaid_principal")
                                                              .alias("amt"))).alias("paid")))
    lend_idx = F.greatest(_month_index(F.to_date("lend_time"), first), F.lit(0))
    book = (loans.where(F.to_date("lend_time") <= F.lit(last))
            .select(F.col("id").alias("loan_id"), "loan_amount", lend_idx.alias("start"))
            .join(repaid, "loan_id", "left"))
    left = F.expr(f"""transform(sequence(start, {k - 1}), t -> named_struct('t', t, 'bal', loan_amount - aggregate(
        coalesce(paid, array()), CAST(0 AS DECIMAL(22,2)),
        (sum, p) -> IF(p.idx <= t, CAST(sum + coalesce(p.amt, 0) AS DECIMAL(22,2)), sum))))""")
    rows = book.select(F.explode(left).alias("p")).select("p.t", "p.bal")
    return (rows.groupBy("t").agg(F.sum("bal").cast(MONEY).alias("balance"),
                                  F.count(F.when(F.col("bal") > 0, 1)).alias("n_active"))
            .select(_month_end(F.col("t"), first).alias("month_end"), "balance", "n_active"))


def month_end_balance(spark: SparkSession, folder: str) -> DataFrame:
    return month_end_balances(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))


MONTH_END_BALANCE_SQL = """
WITH me AS (SELECT CAST(last_day(d) AS DATE) AS t
            FROM generate_series(DATE '2023-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) g(d)),
lb AS (SELECT me.t, l.id, l.loan_amount FROM me JOIN loan_credit l ON CAST(l.lend_time AS DATE) <= me.t),
rp AS (SELECT me.t, i.loan_id, sum(i.repaid_principal) AS paid
       FROM me JOIN repay_plan_item i ON i.repaid_time IS NOT NULL AND CAST(i.repaid_time AS DATE) <= me.t
       GROUP BY me.t, i.loan_id),
b AS (SELECT lb.t, lb.id, lb.loan_amount - coalesce(rp.paid, 0) AS bal
      FROM lb LEFT JOIN rp ON rp.t = lb.t AND rp.loan_id = lb.id)
SELECT t AS month_end, CAST(sum(bal) AS DECIMAL(22,2)) AS balance,
       count(*) FILTER (WHERE bal > 0) AS n_active
FROM b GROUP BY t
"""


# ------------------------------------------------------------------ vintages
VINTAGE_SQL = """
WITH bad_item AS (
  SELECT loan_id, min(due_date + 31) AS bad_from FROM repay_plan_item
  WHERE repaid_principal + repaid_interest < due_principal + due_interest
     OR repaid_time IS NULL OR CAST(repaid_time AS DATE) > due_date + 30
  GROUP BY loan_id),
lv AS (SELECT l.id, l.loan_amount, date_trunc('month', l.lend_time)::DATE AS v, b.bad_from
       FROM loan_credit l LEFT JOIN bad_item b ON b.loan_id = l.id),
obs AS (SELECT DISTINCT v, k, CAST(last_day(v + k * INTERVAL 1 MONTH) AS DATE) AS t
        FROM lv, range(1, 200) r(k)
        WHERE CAST(last_day(v + k * INTERVAL 1 MONTH) AS DATE) <= DATE '2024-09-30')
SELECT strftime(o.v, '%Y-%m') AS lend_month, CAST(o.k AS INTEGER) AS mob, count(*) AS n_loans,
       CAST(sum(lv.loan_amount) AS DECIMAL(22,2)) AS lent_amount,
       count(*) FILTER (WHERE lv.bad_from <= o.t) AS bad_loans,
       CAST(coalesce(sum(lv.loan_amount) FILTER (WHERE lv.bad_from <= o.t), 0) AS DECIMAL(22,2)) AS bad_amount,
       coalesce(sum(lv.loan_amount) FILTER (WHERE lv.bad_from <= o.t), 0)::DOUBLE / sum(lv.loan_amount)::DOUBLE
         AS bad_rate
FROM obs o JOIN lv ON lv.v = o.v GROUP BY 1, 2
"""

GRACE_DAYS = 30


def bad_from_dates(items: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per loan, the first day it counts as bad: the day after ``due_date + grace`` of its
    earliest instalment not fully repaid by that day."""
    cutoff = F.date_add(F.col("due_date"), grace_days)
    late = ((repaid_amount() < due_amount()) | F.col("repaid_time").isNull()
            | (F.to_date("repaid_time") > cutoff))
    return (items.where(late).groupBy("loan_id")
            .agg(F.min(F.date_add(F.col("due_date"), grace_days + 1)).alias("bad_from")))


def _months_between(a: Column, b: Column) -> Column:
    """Calendar months from the month of ``b`` to the month of ``a``."""
    return (F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))


def vintage_curve(loans: DataFrame, items: DataFrame, as_of: _dt.date = REPORT_DATE,
                  grace_days: int = GRACE_DAYS) -> DataFrame:
    """Share of lent amount 30+ days overdue by lending month and months on book.

    Loans collapse to (vintage, first bad month on book) before any expansion,
    so the month-on-book fan-out runs over a few hundred summary rows.
    """
    bad = bad_from_dates(items, grace_days).withColumnRenamed("loan_id", "id")
    v = F.trunc("lend_time", "month")
    last_k = _months_between(F.lit(as_of), F.col("v")) - F.when(F.last_day(F.lit(as_of)) > F.lit(as_of), 1).otherwise(0)
    per = (loans.select("id", "loan_amount", v.alias("v")).join(bad, "id", "left")
           .withColumn("kstar", F.when(F.col("bad_from").isNotNull(),
                                       F.greatest(_months_between(F.col("bad_from"), F.col("v")), F.lit(1))))
           .groupBy("v", "kstar").agg(F.count("*").alias("n"), F.sum("loan_amount").alias("amt")))
    vint = (per.groupBy("v").agg(F.sum("n").alias("n_loans"), F.sum("amt").alias("lent_amount"),
                                 F.map_from_entries(F.collect_list(F.when(
                                     F.col("kstar").isNotNull(),
                                     F.struct("kstar", F.struct("n", "amt"))))).alias("bad"))
            .withColumn("last_k", last_k))
    rows = vint.where(F.col("last_k") >= 1).select(
        "v", "n_loans", "lent_amount",
        F.explode(F.expr("""transform(sequence(1, last_k), k -> named_struct(
            'k', k,
            'bn', aggregate(map_values(map_filter(bad, (s, x) -> s <= k)), CAST(0 AS BIGINT), (a, x) -> a + x.n),
            'ba', aggregate(map_values(map_filter(bad, (s, x) -> s <= k)), CAST(0 AS DECIMAL(22,2)),
                            (a, x) -> CAST(a + x.amt AS DECIMAL(22,2)))))""")).alias("p"))
    return rows.select(month_key("v").alias("lend_month"), F.col("p.k").cast("int").alias("mob"),
                       F.col("n_loans").cast("bigint").alias("n_loans"),
                       F.col("lent_amount").cast(MONEY).alias("lent_amount"),
                       F.col("p.bn").cast("bigint").alias("bad_loans"),
                       F.col("p.ba").cast(MONEY).alias("bad_amount"),
                       (F.col("p.ba").cast("double") / F.col("lent_amount").cast("double")).alias("bad_rate"))


def vintage_overdue_curve(spark: SparkSession, folder: str) -> DataFrame:
    return vintage_curve(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ roll rates
def schedule_history(items: DataFrame, last: _dt.date = REPORT_DATE) -> DataFrame:
    """Per ``loan_id`` what its states up to ``last`` depend on, and ``outstanding`` principal.

    One grouping gathers each loan's last payment and those instalments that were still unpaid at a month end
    after their due date, which are few.
    """
    paid_on = F.when((repaid_amount() >= due_amount()) & F.col("repaid_time").isNotNull(),
                     F.to_date("repaid_time"))
    next_end = F.last_day(F.date_add("due_date", 1))
    was_late = (next_end <= F.lit(last)) & (F.col("paid_on").isNull() | (F.col("paid_on") > next_end))
    return (items.withColumn("paid_on", paid_on).groupBy("loan_id")
            .agg(F.count(F.when(F.col("paid_on").isNull(), 1)).alias("n_open"),
                 F.max("paid_on").alias("last_paid"),
                 F.collect_list(F.when(was_late, F.struct("due_date", "paid_on"))).alias("late"),
                 F.sum(F.col("due_principal") - F.col("repaid_principal")).alias("outstanding")))


def month_end_states(first: _dt.date, last: _dt.date) -> Column:
    """Date ``t`` and ``state`` of a loan at every month end since ``lent_on``, from its schedule history."""
    month_ends = ", ".join(f"last_day(add_months(DATE '{first.replace(day=1)}', {i}))"
                           for i in range(_n_month_ends(first, last)))
    dpd = """datediff(t, array_min(transform(filter(late, p -> p.due_date < t AND (p.paid_on IS NULL OR p.paid_on > t)),
                                            p -> p.due_date)))"""
    return F.expr(f"""transform(filter(array({month_ends}), t -> t >= lent_on), t -> named_struct('t', t, 'state',
        CASE WHEN n_open IS NULL OR (n_open = 0 AND last_paid <= t) THEN 'settled'
             ELSE aggregate(array({dpd}), 'current', (none, d) ->
                 CASE WHEN d IS NULL THEN 'current' WHEN d <= 30 THEN 'M1' WHEN d <= 60 THEN 'M2'
                      WHEN d <= 90 THEN 'M3' ELSE 'M4+' END) END))""")


def loan_states(loans: DataFrame, items: DataFrame, first: _dt.date = FIRST_MONTH_END,
                last: _dt.date = REPORT_DATE) -> DataFrame:
    """``loan_id`` and ``states``: date ``t`` and ``state`` at every month end since the loan was lent.

    An instalment is paid by t when fully repaid with a repayment date <= t; a loan is settled when all are,
    also if it has none.
    """
    return (loans.select(F.col("id").alias("loan_id"), F.to_date("lend_time").alias("lent_on"))
            .where(F.col("lent_on") <= F.lit(last)).join(schedule_history(items, last), "loan_id", "left")
            .select("loan_id", month_end_states(first, last).alias("states")))


def transitions_and_positions(loans: DataFrame, items: DataFrame, first: _dt.date = FIRST_MONTH_END,
                              last: _dt.date = REPORT_DATE) -> DataFrame:
    """Loans per month end, state and state at the next month end.

    Rows of the last month end have no ``to_state``: they count the loans in each state at that time.  A loan
    lent in the last month has such a position but no transition.
    """
    moves = F.expr("""transform(states, (s, i) -> named_struct(
        't', s.t, 'from_state', s.state, 'to_state', get(states, i + 1).state))""")
    return (loan_states(loans, items, first, last).select(F.explode(moves).alias("m")).select("m.*")
            .groupBy("t", "from_state", "to_state").agg(F.count("*").alias("n_loans"))
            .select(month_key("t").alias("from_month"), "from_state", "to_state", "n_loans"))


def roll_rates(loans: DataFrame, items: DataFrame, first: _dt.date = FIRST_MONTH_END,
               last: _dt.date = REPORT_DATE) -> DataFrame:
    """Loans moving between delinquency states from each month end to the next."""
    return transitions_and_positions(loans, items, first, last).where(F.col("to_state").isNotNull())


def roll_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return roll_rates(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))


FORECAST_FIRST = "2024-03"
FORECAST_LAST = "2024-08"
FORECAST_MONTHS = 6


def roll_forecast(spark: SparkSession, loans: DataFrame, items: DataFrame,
                  first_pair: str = FORECAST_FIRST, last_pair: str = FORECAST_LAST,
                  months: int = FORECAST_MONTHS) -> DataFrame:
    """Expected loans per state ``months`` month ends ahead by repeated roll-rate transitions.

    Transition shares come from the month pairs starting ``first_pair`` to
    ``last_pair``; a state with no observed exit stays where it is.  The
    transition counts are computed in one pass and checkpointed.  The matrix
    and the starting vector have one entry per delinquency state (pair), so
    both are gathered into a single row and the month steps run as one SQL
    higher-order expression, in one job, however many months are asked for.
    """
    checkpoint_dir(spark)
    counts = transitions_and_positions(loans, items).checkpoint(eager=True)
    moves = (counts.where(F.col("to_state").isNotNull()
                          & (F.col("from_month") >= first_pair) & (F.col("from_month") <= last_pair))
             .groupBy("from_state", "to_state").agg(F.sum("n_loans").alias("n")))
    totals = moves.groupBy("from_state").agg(F.sum("n").alias("tot"))
    observed = (moves.join(totals, "from_state")
                .select("from_state", "to_state", (F.col("n") / F.col("tot")).cast("double").alias("p")))
    starts = (counts.where(F.col("to_state").isNull())
              .groupBy("from_state").agg(F.sum("n_loans").cast("double").alias("x")))
    states = "array(" + ", ".join(f"'{st}'" for st in DELINQUENCY_STATES) + ")"
    n = len(DELINQUENCY_STATES)
    # p[i][j]: share moving from state i to state j; rows with no observed exit keep their loans.
    matrix = F.expr(f"""transform({states}, (fs, i) -> transform({states}, (ts, j) ->
        CASE WHEN NOT exists(m, e -> e.from_state = fs) THEN IF(i = j, 1D, 0D)
             ELSE coalesce(aggregate(filter(m, e -> e.from_state = fs AND e.to_state = ts), 0D,
                                     (a, e) -> a + e.p), 0D) END))""")
    start = F.expr(f"""transform({states}, st -> coalesce(aggregate(filter(v, e -> e.from_state = st), 0D,
        (a, e) -> a + e.x), 0D))""")
    steps = F.expr(f"""slice(aggregate(sequence(1, {months}), array(v0),
        (h, k) -> concat(h, array(transform(sequence(0, {n - 1}), j ->
            aggregate(sequence(0, {n - 1}), 0D, (a, i) -> a + element_at(h, -1)[i] * p[i][j]))))), 2, {months})""")
    entries = observed.withColumn("x", F.lit(None).cast("double")).unionByName(
        starts.select("from_state", F.lit(None).cast("string").alias("to_state"),
                      F.lit(None).cast("double").alias("p"), "x"))
    is_move = F.col("to_state").isNotNull()
    gathered = entries.agg(F.collect_list(F.when(is_move, F.struct("from_state", "to_state", "p"))).alias("m"),
                           F.collect_list(F.when(~is_move, F.struct("from_state", "x"))).alias("v"))
    return (gathered.select(matrix.alias("p"), start.alias("v0"))
            .select(F.posexplode(steps).alias("step", "vec"))
            .select((F.col("step") + 1).alias("month_ahead"),
                    F.posexplode("vec").alias("i", "expected_loans"))
            .select("month_ahead", F.expr(f"{states}[i]").alias("state"), "expected_loans"))


def roll_rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return roll_forecast(spark, read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ effective rate
#: Newton steps after which a rate counts as not found; usual schedules need about five.
RATE_STEPS = 200


def effective_rates(loans: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly internal rate of return of each loan's schedule and the annual rate (12 x monthly).

    Solves ``loan_amount = sum(payment_k / (1 + i) ** period_k)`` for ``y = ln(1 + i)``.  In ``y`` the present
    value falls and is convex, so Newton steps from below the root rise to it without a bracket, whatever the
    rate.  The start, where all payments come at their mean period, is never above the root.  The rate is NULL
    where none exists, such as for a loan amount or payments of zero.
    """
    flow = F.struct(F.col("period_no").alias("k"), due_amount().cast("double").alias("amt"))
    flows = items.groupBy("loan_id").agg(
        F.collect_list(F.when(due_amount().isNotNull(), flow)).alias("cf"),
        F.sum(due_amount()).cast("double").alias("total"),
        F.sum(due_amount() * F.col("period_no")).cast("double").alias("weighted"))
    solve = F.expr(f"""aggregate(sequence(1, {RATE_STEPS}),
        named_struct('y', ln(total / pv0) * total / nullif(weighted, 0), 'done', false),
        (at, n) -> IF(at.done, at, aggregate(cf, named_struct('f', -pv0, 'd', 0D),
            (s, c) -> named_struct('f', s.f + c.amt * exp(-c.k * at.y), 'd', s.d + c.k * c.amt * exp(-c.k * at.y)),
            s -> named_struct('y', at.y + s.f / nullif(s.d, 0),
                              'done', coalesce(abs(s.f / nullif(s.d, 0)) <= 1e-13 * (1 + abs(at.y)), true)))),
        at -> IF(at.done, expm1(at.y), NULL))""")
    return (loans.select(F.col("id").alias("loan_id"), F.nullif(F.col("loan_amount").cast("double"), F.lit(0.0))
                         .alias("pv0"))
            .join(flows, "loan_id")
            .select("loan_id", solve.alias("monthly_irr"))
            .withColumn("apr", F.col("monthly_irr") * 12))


def loan_effective_apr(spark: SparkSession, folder: str) -> DataFrame:
    return effective_rates(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))


ROLL_RATE_SQL = """
WITH me AS (SELECT row_number() OVER (ORDER BY d) - 1 AS i, CAST(last_day(d) AS DATE) AS t
            FROM generate_series(DATE '2023-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) g(d)),
it AS (SELECT loan_id, due_date,
              CASE WHEN repaid_principal + repaid_interest >= due_principal + due_interest
                        AND repaid_time IS NOT NULL THEN CAST(repaid_time AS DATE) END AS paid_on
       FROM repay_plan_item),
lm AS (SELECT l.id, me.i, me.t FROM loan_credit l JOIN me ON CAST(l.lend_time AS DATE) <= me.t),
st AS (
  SELECT lm.id, lm.i, lm.t,
         count(it.loan_id) FILTER (WHERE it.paid_on IS NULL OR it.paid_on > lm.t) AS n_open,
         max(lm.t - it.due_date) FILTER (WHERE it.due_date < lm.t AND (it.paid_on IS NULL OR it.paid_on > lm.t)) AS dpd
  FROM lm LEFT JOIN it ON it.loan_id = lm.id GROUP BY lm.id, lm.i, lm.t),
s AS (SELECT id, i, t, CASE WHEN n_open = 0 THEN 'settled' WHEN coalesce(dpd, 0) <= 0 THEN 'current'
                            WHEN dpd <= 30 THEN 'M1' WHEN dpd <= 60 THEN 'M2' WHEN dpd <= 90 THEN 'M3'
                            ELSE 'M4+' END AS state FROM st)
SELECT strftime(a.t, '%Y-%m') AS from_month, a.state AS from_state, b.state AS to_state, count(*) AS n_loans
FROM s a JOIN s b ON b.id = a.id AND b.i = a.i + 1 GROUP BY 1, 2, 3
"""

LOAN_IRR_CHECK_SQL = """
SELECT l.id AS loan_id, l.loan_amount::DOUBLE AS pv0,
       list({'k': i.period_no, 'amt': (i.due_principal + i.due_interest)::DOUBLE}) AS cf
FROM loan_credit l JOIN repay_plan_item i ON i.loan_id = l.id GROUP BY l.id, l.loan_amount
"""


# ------------------------------------------------------------------ portfolio quality per manager
MANAGER_PORTFOLIO_SQL = """
WITH bad AS (
  SELECT loan_id, min(due_date + 31) AS bad_from FROM repay_plan_item
  WHERE repaid_principal + repaid_interest < due_principal + due_interest
     OR repaid_time IS NULL OR CAST(repaid_time AS DATE) > due_date + 30
  GROUP BY loan_id),
l AS (SELECT l.manager_id, l.loan_amount, coalesce(b.bad_from <= DATE '2024-09-30', false) AS is_bad
      FROM loan_credit l LEFT JOIN bad b ON b.loan_id = l.id WHERE l.manager_id IS NOT NULL)
SELECT l.manager_id, m.manager_name, count(*) AS n_loans, CAST(sum(loan_amount) AS DECIMAL(22,2)) AS lent_amount,
       count(*) FILTER (WHERE is_bad) AS bad_loans,
       CAST(coalesce(sum(loan_amount) FILTER (WHERE is_bad), 0) AS DECIMAL(22,2)) AS bad_amount,
       coalesce(sum(loan_amount) FILTER (WHERE is_bad), 0)::DOUBLE / sum(loan_amount)::DOUBLE AS bad_rate
FROM l LEFT JOIN com_manager_info m ON m.id = l.manager_id
GROUP BY l.manager_id, m.manager_name
"""


def manager_portfolio(loans: DataFrame, items: DataFrame, managers: DataFrame,
                      as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Per account manager: loans, amount lent, and loans and amount 30+ days overdue by ``as_of``."""

    bad = bad_from_dates(items).withColumnRenamed("loan_id", "id")
    is_bad = F.coalesce(F.col("bad_from") <= F.lit(as_of), F.lit(False))
    per = (loans.where(F.col("manager_id").isNotNull()).select("id", "manager_id", "loan_amount")
           .join(bad, "id", "left")
           .groupBy("manager_id")
           .agg(F.count("*").alias("n_loans"), money_sum(F.col("loan_amount")).alias("lent_amount"),
                F.count(F.when(is_bad, 1)).alias("bad_loans"),
                F.coalesce(money_sum(F.when(is_bad, F.col("loan_amount"))), zero_money()).alias("bad_amount")))
    names = managers.select(F.col("id").alias("manager_id"), "manager_name")
    return (per.join(names, "manager_id", "left")
            .select("manager_id", "manager_name", "n_loans", "lent_amount", "bad_loans", "bad_amount",
                    (F.col("bad_amount").cast("double") / F.col("lent_amount").cast("double")).alias("bad_rate")))


def manager_portfolio_quality(spark: SparkSession, folder: str) -> DataFrame:
    return manager_portfolio(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"),
                             read_table(spark, folder, "com_manager_info"))


# ------------------------------------------------------------------ fines
FINES_BY_MONTH_SQL = """
SELECT strftime(due_date, '%Y-%m') AS due_month, count(*) AS n_fined,
       CAST(sum(overdue_fine) AS DECIMAL(22,2)) AS fine_amount,
       count(*) FILTER (WHERE repaid_principal + repaid_interest >= due_principal + due_interest) AS n_fined_repaid
FROM repay_plan_item WHERE overdue_fine > 0 GROUP BY 1
"""


def fines_by_due_month(items: DataFrame) -> DataFrame:
    """Instalments charged an overdue fine, total fines, and how many of them were then fully repaid."""
    return (items.where(F.col("overdue_fine") > 0)
            .groupBy(month_key("due_date").alias("due_month"))
            .agg(F.count("*").alias("n_fined"), money_sum(F.col("overdue_fine")).alias("fine_amount"),
                 F.count(F.when(repaid_amount() >= due_amount(), 1)).alias("n_fined_repaid")))


def overdue_fine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fines_by_due_month(read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ product performance
PRODUCT_PERFORMANCE_SQL = """
WITH bad AS (
  SELECT loan_id, min(due_date + 31) AS bad_from FROM repay_plan_item
  WHERE repaid_principal + repaid_interest < due_principal + due_interest
     OR repaid_time IS NULL OR CAST(repaid_time AS DATE) > due_date + 30
  GROUP BY loan_id),
l AS (SELECT l.product_code, l.loan_amount, l.annual_rate, coalesce(b.bad_from <= DATE '2024-09-30', false) AS is_bad
      FROM loan_credit l LEFT JOIN bad b ON b.loan_id = l.id)
SELECT product_code, count(*) AS n_loans, CAST(sum(loan_amount) AS DECIMAL(22,2)) AS lent_amount,
       sum(annual_rate * loan_amount)::DOUBLE / sum(loan_amount)::DOUBLE AS weighted_rate,
       count(*) FILTER (WHERE is_bad) AS bad_loans,
       coalesce(sum(loan_amount) FILTER (WHERE is_bad), 0)::DOUBLE / sum(loan_amount)::DOUBLE AS bad_rate
FROM l GROUP BY product_code
"""


def product_performance_of(loans: DataFrame, items: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Per product: loans, amount lent, amount-weighted annual rate and 30+ days overdue share by ``as_of``."""
    bad = bad_from_dates(items).withColumnRenamed("loan_id", "id")
    is_bad = F.coalesce(F.col("bad_from") <= F.lit(as_of), F.lit(False))
    per = (loans.select("id", "product_code", "loan_amount", "annual_rate").join(bad, "id", "left")
           .groupBy("product_code")
           .agg(F.count("*").alias("n_loans"), F.sum("loan_amount").alias("amt"),
                F.sum(F.col("annual_rate") * F.col("loan_amount")).alias("rate_amt"),
                F.count(F.when(is_bad, 1)).alias("bad_loans"),
                F.sum(F.when(is_bad, F.col("loan_amount"))).alias("bad_amt")))
    return per.select("product_code", "n_loans", F.col("amt").cast(MONEY).alias("lent_amount"),
                      (F.col("rate_amt").cast("double") / F.col("amt").cast("double")).alias("weighted_rate"),
                      "bad_loans",
                      (F.coalesce(F.col("bad_amt"), F.lit(0)).cast("double") / F.col("amt").cast("double"))
                      .alias("bad_rate"))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return product_performance_of(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ early settlement
EARLY_SETTLEMENT_SQL = """
WITH i AS (
  SELECT loan_id, max(due_date) AS last_due,
         count(*) FILTER (WHERE repaid_time IS NULL
                          OR repaid_principal + repaid_interest < due_principal + due_interest) AS open_items,
         max(CAST(repaid_time AS DATE)) AS last_paid
  FROM repay_plan_item GROUP BY loan_id)
SELECT strftime(l.lend_time, '%Y-%m') AS lend_month, count(*) AS n_loans,
       count(*) FILTER (WHERE i.open_items = 0) AS n_settled,
       count(*) FILTER (WHERE i.open_items = 0 AND i.last_paid < i.last_due) AS n_settled_early
FROM loan_credit l JOIN i ON i.loan_id = l.id GROUP BY 1
"""


def settlement_by_lend_month(loans: DataFrame, items: DataFrame) -> DataFrame:
    """Per lending month: loans with a schedule, loans fully repaid, and those repaid before their last due day."""
    per = (items.groupBy("loan_id")
           .agg(F.max("due_date").alias("last_due"),
                F.count(F.when(F.col("repaid_time").isNull() | (repaid_amount() < due_amount()), 1)).alias("open"),
                F.max(F.to_date("repaid_time")).alias("last_paid"))
           .withColumnRenamed("loan_id", "id"))
    settled = F.col("open") == 0
    return (loans.select("id", "lend_time").join(per, "id")
            .groupBy(month_key("lend_time").alias("lend_month"))
            .agg(F.count("*").alias("n_loans"), F.count(F.when(settled, 1)).alias("n_settled"),
                 F.count(F.when(settled & (F.col("last_paid") < F.col("last_due")), 1)).alias("n_settled_early")))


def early_settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return settlement_by_lend_month(read_table(spark, folder, "loan_credit"),
                                    read_table(spark, folder, "repay_plan_item"))
