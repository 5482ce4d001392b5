import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerstack.plans import credit, reports, risk
from ledgerstack.sources.files import read_table
from tests.conftest import data_folder


def _bisect_irr(amount, flows):
    lo, hi = -0.99, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if sum(p / (1 + mid) ** k for k, p in flows) - amount > 0:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def test_irr_matches_brute_force_on_built_schedules(spark):
    # Made-up loans: level payments, a zero-rate loan, a single balloon and repeated period rows.
    schedules = {
        1: (1200.0, [(k, 105.0) for k in range(1, 13)]),
        2: (600.0, [(k, 100.0) for k in range(1, 7)]),
        3: (1000.0, [(24, 1500.0)]),
        4: (300.0, [(1, 50.0), (1, 60.0), (2, 110.0), (3, 100.0)]),
    }
    loans = spark.createDataFrame([(i, Decimal(str(a))) for i, (a, _) in schedules.items()],
                                  "id long, loan_amount decimal(12,2)")
    items = spark.createDataFrame(
        [(i, k, Decimal(str(p)), Decimal("0")) for i, (_, fl) in schedules.items() for k, p in fl] + [(5, 1, Decimal("9"), Decimal("1"))],
        "loan_id long, period_no int, due_principal decimal(12,2), due_interest decimal(12,2)")
    got = {r["loan_id"]: r for r in credit.effective_rates(loans, items).collect()}
    assert set(got) == {1, 2, 3, 4}
    for i, (amount, flows) in schedules.items():
        want = _bisect_irr(amount, flows)
        assert abs(got[i]["monthly_irr"] - want) <= max(1e-6 * abs(want), 1e-9)
        assert abs(got[i]["apr"] - 12 * got[i]["monthly_irr"]) < 1e-12
    assert abs(got[2]["monthly_irr"]) < 1e-9


def test_irr_present_value_residual_on_real_loans(spark, folder):
    irr = {r[0]: r[1] for r in credit.loan_effective_apr(spark, folder).select("loan_id", "monthly_irr").collect()}
    items = read_table(spark, folder, "repay_plan_item").groupBy("loan_id").agg(
        F.collect_list(F.struct("period_no", (F.col("due_principal") + F.col("due_interest")).cast("double"))))
    loans = {r[0]: float(r[1]) for r in read_table(spark, folder, "loan_credit").select("id", "loan_amount").collect()}
    for loan_id, flows in items.collect():
        i = irr[loan_id]
        pv = sum(p / (1 + i) ** k for k, p in flows)
        assert abs(pv - loans[loan_id]) / loans[loan_id] < 1e-9


def test_roll_forecast_keeps_the_loan_count(spark, folder):
    f = credit.roll_rate_forecast(spark, folder)
    n = read_table(spark, folder, "loan_credit").where(F.to_date("lend_time") <= F.lit(dt.date(2024, 9, 30))).count()
    sums = f.groupBy("month_ahead").agg(F.sum("expected_loans").alias("s")).collect()
    assert sorted(r["month_ahead"] for r in sums) == [1, 2, 3, 4, 5, 6]
    assert all(abs(r["s"] - n) < 1e-6 for r in sums)
    assert f.count() == 36


def test_vintage_bad_amount_never_falls(spark, folder):
    rows = credit.vintage_overdue_curve(spark, folder).orderBy("lend_month", "mob").collect()
    by = {}
    for r in rows:
        by.setdefault(r["lend_month"], []).append(r["bad_amount"])
    assert all(a <= b for v in by.values() for a, b in zip(v, v[1:]))


def _exact_rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_quantiles_are_actual_values_near_the_exact_rank(spark, folder):
    loans = read_table(spark, folder, "loan_credit").select("product_code", F.col("loan_amount").cast("double"))
    per = {}
    for p, a in loans.collect():
        per.setdefault(p, []).append(a)
    for r in reports.loan_amount_quantiles(spark, folder).collect():
        vals = per[r["product_code"]]
        assert r["n_loans"] == len(vals)
        assert _exact_rank_ok(vals, 0.5, r["p50_amount"]) and _exact_rank_ok(vals, 0.95, r["p95_amount"])


def test_distinct_estimate_within_five_percent(spark, folder):
    exact = {r[0]: r[1] for r in read_table(spark, folder, "loan_apply")
             .groupBy(F.date_format("apply_time", "yyyy-MM")).agg(F.count_distinct("user_id")).collect()}
    for r in reports.distinct_borrowers_approx(spark, folder).collect():
        assert abs(r["applicants_est"] - exact[r["apply_month"]]) <= 0.05 * exact[r["apply_month"]]


def test_risk_score_has_held_out_signal(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = data_folder("sf0.1")
    scores = risk.overdue_risk_score(spark, folder)
    labels = risk.loan_labels(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "repay_plan_item"))
    joined = scores.join(labels, "loan_id")
    assert joined.count() >= 500
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.55


def test_rates_beyond_any_usual_range(spark):
    # Made-up loans of one payment: 5,000 % a month, almost nothing paid back, and no amount to solve for.
    loans = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("1000.00")), (3, Decimal("0.00"))],
                                  "id long, loan_amount decimal(12,2)")
    items = spark.createDataFrame([(1, 1, Decimal("510.00"), Decimal("0.00")), (2, 1, Decimal("1.00"), Decimal("0.00")),
                                   (3, 1, Decimal("5.00"), Decimal("0.00"))],
                                  "loan_id long, period_no int, due_principal decimal(12,2), due_interest decimal(12,2)")
    got = {r.loan_id: r.monthly_irr for r in credit.effective_rates(loans, items).collect()}
    assert abs(got[1] - 50) < 1e-9 and abs(got[2] + 0.999) < 1e-9 and got[3] is None


def test_channel_fees_per_borrower_and_loan(spark):
    # Made-up loans: two of one borrower in a month, one without a channel.
    t = dt.datetime(2024, 3, 5)
    loans = spark.createDataFrame([(1, 7, t, Decimal("100.00")), (1, 7, t, Decimal("300.00")), (None, 8, t, Decimal("50.00"))],
                                  "channel_id long, user_id long, lend_time timestamp_ntz, loan_amount decimal(12,2)")
    channels = spark.createDataFrame([(1, "Web", Decimal("5.00"), Decimal("1.50"))],
                                     "id long, name string, channel_cus_fee decimal(12,2), channel_perf_fee decimal(12,2)")
    got = {r.channel_id: r for r in reports.channel_costs(loans, channels).collect()}
    assert (got[1].customer_fee, got[1].performance_fee, got[1].total_fee, got[1].cost_ratio) == (5, 3, 8, 0.02)
    assert (got[None].n_loans, got[None].total_fee, got[None].channel_name) == (1, 0, None)
