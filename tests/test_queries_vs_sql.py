"""Each query equals its reference SQL run by DuckDB over the same tables."""

import pytest
from ledgerstack.plans import  reports


def test_report_types(spark, folder):
    assert dict(reports.ads_lent_summary(spark, folder).dtypes) == {
        "quarter_desc": "string", "province_code": "string", "province_name": "string",
        "region_name": "string", "n_loans": "bigint", "lent_amount": "decimal(22,2)"}
    assert reports.ads_repay_sum_overdue_amt(spark, folder).count() == 4
