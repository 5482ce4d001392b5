"""Loss provision: principal expected to be lost, from delinquency states and how loans moved between them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.credit import DELINQUENCY_STATES, MONEY, REPORT_DATE, zero_money
from ..sources.files import read_table
from ..sources.shared import stored
from .credit import month_end_states, schedule_history

#: First month end of the observed moves, the state from which nothing is recovered, and months looked ahead.
FIRST_OBSERVED = _dt.date(2024, 3, 31)
LOST = "M4+"
MONTHS_AHEAD = 12

LOSS_PROVISION_SQL = """
WITH me AS (SELECT row_number() OVER (ORDER BY d) - 1 AS i, CAST(last_day(d) AS DATE) AS t
            FROM generate_series(DATE '2024-03-01', DATE '2024-09-01', INTERVAL 1 MONTH) g(d)),
it AS (SELECT loan_id, due_date, due_principal - repaid_principal AS owed,
              CASE WHEN repaid_principal + repaid_interest >= due_principal + due_interest
                        AND repaid_time IS NOT NULL THEN CAST(repaid_time AS DATE) END AS paid_on
       FROM repay_plan_item),
st AS (
  SELECT l.id, l.product_code, me.i, sum(it.owed) AS owed,
         count(*) FILTER (WHERE it.paid_on IS NULL OR it.paid_on > me.t) AS n_open,
         coalesce(max(me.t - it.due_date) FILTER (WHERE it.due_date < me.t AND (it.paid_on IS NULL OR it.paid_on > me.t)), 0)
           AS dpd
  FROM loan_credit l JOIN me ON CAST(l.lend_time AS DATE) <= me.t JOIN it ON it.loan_id = l.id
  GROUP BY l.id, l.product_code, me.i),
s AS (SELECT *, CASE WHEN n_open = 0 THEN 'settled' WHEN dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN 'M1'
                     WHEN dpd <= 60 THEN 'M2' WHEN dpd <= 90 THEN 'M3' ELSE 'M4+' END AS state FROM st),
m AS (SELECT a.state AS a, b.state AS b, count(*) AS n FROM s a JOIN s b ON b.id = a.id AND b.i = a.i + 1
      WHERE a.state <> 'M4+' GROUP BY 1, 2),
p1 AS (SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS p FROM m
       UNION ALL SELECT state, state, 1.0 FROM (SELECT unnest(['current', 'M1', 'M2', 'M3', 'M4+', 'settled']) AS state)
                 WHERE state NOT IN (SELECT a FROM m)),
p2 AS (SELECT x.a, y.b, sum(x.p * y.p) AS p FROM p1 x JOIN p1 y ON y.a = x.b GROUP BY 1, 2),
p4 AS (SELECT x.a, y.b, sum(x.p * y.p) AS p FROM p2 x JOIN p2 y ON y.a = x.b GROUP BY 1, 2),
p8 AS (SELECT x.a, y.b, sum(x.p * y.p) AS p FROM p4 x JOIN p4 y ON y.a = x.b GROUP BY 1, 2),
p12 AS (SELECT x.a, y.b, sum(x.p * y.p) AS p FROM p8 x JOIN p4 y ON y.a = x.b GROUP BY 1, 2),
e AS (SELECT s.product_code, count(*) AS n_loans, CAST(sum(s.owed) AS DECIMAL(22,2)) AS owed,
             sum(CAST(s.owed AS DOUBLE) * coalesce(p12.p, 0)) AS loss
      FROM s LEFT JOIN p12 ON p12.a = s.state AND p12.b = 'M4+' WHERE s.i = 6 GROUP BY 1)
SELECT product_code, n_loans, owed AS outstanding_principal, loss AS expected_loss,
       loss / nullif(CAST(owed AS DOUBLE), 0) AS loss_rate FROM e
"""


def loss_chances(moves: dict[tuple[str, str], int], months: int = MONTHS_AHEAD, lost: str = LOST) -> dict[str, float]:
    """Chance per state that a loan is lost after ``months`` steps.

    ``moves`` counts the loans that went from one state to another (or stayed) within a month.  Lost loans stay lost, and a
    state that no loan was in stays as it is.
    """
    chance = {state: float(state == lost) for state in DELINQUENCY_STATES}
    totals = {state: sum(n for (a, _), n in moves.items() if a == state) for state in chance}
    for _ in range(months):
        chance = {a: chance[a] if a == lost or not totals[a] else
                  sum(moves.get((a, b), 0) / totals[a] * chance[b] for b in chance) for a in chance}
    return chance


def provision_by_product(loans: DataFrame, items: DataFrame, first: _dt.date = FIRST_OBSERVED,
                         last: _dt.date = REPORT_DATE, months: int = MONTHS_AHEAD) -> DataFrame:
    """Loans, outstanding principal and expected loss per product at ``last``.

    Moves are observed from month end ``first`` to month end ``last``.  Loans without instalments are left out.  One pass over the
    instalments gives both the moves and the present positions, counted per product and pair of states; all
    else works on these few rows.
    """
    states = F.expr("""transform(states, (s, i) -> named_struct('from_state', s.state, 'to_state', get(states, i + 1).state))""")
    lent = loans.select(F.col("id").alias("loan_id"), "product_code", F.to_date("lend_time").alias("lent_on"))
    counts = stored(lent.where(F.col("lent_on") <= F.lit(last)).join(schedule_history(items, last), "loan_id")
                    .withColumn("states", month_end_states(first, last))
                    .select("product_code", "outstanding", F.explode(states).alias("move"))
                    .groupBy("product_code", "move.from_state", "move.to_state")
                    .agg(F.count("*").alias("n"), F.sum("outstanding").alias("owed")), "loan-moves")
    moves = counts.where(F.col("to_state").isNotNull()).groupBy("from_state", "to_state").agg(F.sum("n"))
    chances = loss_chances({(a, b): n for a, b, n in moves.collect()}, months)
    chance = F.create_map(*(F.lit(x) for pair in chances.items() for x in pair))[F.col("from_state")]
    # The last month end has no next state: these rows are the positions.
    found = counts.where(F.col("to_state").isNull()).groupBy("product_code").agg(
        F.sum("n").alias("n_loans"), F.coalesce(F.sum("owed").cast(MONEY), zero_money()).alias("outstanding_principal"),
        F.coalesce(F.sum(F.col("owed").cast("double") * chance), F.lit(0.0)).alias("expected_loss"))
    return found.withColumn("loss_rate", F.try_divide("expected_loss", F.col("outstanding_principal").cast("double")))


def loss_provision(spark: SparkSession, folder: str) -> DataFrame:
    return provision_by_product(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))
