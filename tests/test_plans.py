"""Physical plan checks: pushdown, map-side reduction and broadcast of size-checked lookups."""

import pytest

from ledgerstack.plans import changelog, credit, dimensions, reports
from ledgerstack.plans.common import current_applications
from ledgerstack.session import DEFAULT_CONF
from ledgerstack.sources.files import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_limits_before_the_shuffle(spark, folder):
    plan = _plan(current_applications(read_table(spark, folder, "loan_apply")))
    assert "WindowGroupLimit" in plan


def test_reports_pre_aggregate(spark, folder):
    plan = _plan(reports.ads_repay_sum(spark, folder))
    assert plan.count("HashAggregate") >= 2


def test_lookup_joins_are_broadcast(spark, folder):
    plan = _plan(reports.ads_lent_summary(spark, folder))
    assert "BroadcastHashJoin" in plan


def test_small_lookups_leave_the_large_table_in_place(spark, folder):
    kept = {key: spark.conf.get(key, None) for key in DEFAULT_CONF if "roadcastJoin" in key}
    for key in kept:
        spark.conf.set(key, DEFAULT_CONF[key])
    try:
        plan = _plan(dimensions.dim_user(spark, folder))
    finally:
        for key, value in kept.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # The only shuffles are those that make the lookups' codes unique.
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert "hashpartitioning" not in "".join(line for line in plan.split("\n") if "user_id" in line)


def test_column_pruning_reaches_the_scan(spark, folder):
    plan = _plan(changelog.repay_log_upsert(spark, folder))
    assert "ReadSchema: struct<his_id:bigint,item_id:bigint,loan_id:bigint,period_no:int,op_type:string" in plan
    assert "created_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_lending_days_reduce_before_the_shuffle(spark, folder):
    plan = _plan(dimensions.cal_quarter(spark, folder))
    assert plan.count("HashAggregate") >= 2 and "Python" not in plan
    assert "PushedFilters: [IsNotNull(lend_time)], ReadSchema: struct<lend_time:timestamp_ntz>" in plan


@pytest.mark.parametrize("query", [credit.roll_rate_matrix, credit.month_end_balance, credit.loan_effective_apr,
                                   credit.schedule_reconcile])
def test_instalments_are_read_and_grouped_once(spark, folder, query):
    lines = query(spark, folder)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert sum("Relation" in line and "due_principal" in line for line in lines) == 1
    assert sum("Aggregate [loan_id" in line for line in lines) == 1
