"""Instalment amounts, days past due and delinquency buckets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report date used by the credit reports: the end of the extraction day.
REPORT_DATE = _dt.date(2024, 9, 30)

# Days-past-due buckets of the overdue reports, in report order.
DPD_BUCKETS = ["1-30", "31-60", "61-90", "90+"]
# Delinquency states of the roll-rate reports, in order of severity.
DELINQUENCY_STATES = ["current", "M1", "M2", "M3", "M4+", "settled"]

MONEY = "decimal(22,2)"


def due_amount() -> Column:
    """Amount due on an instalment: principal plus interest (fines excluded)."""
    return F.col("due_principal") + F.col("due_interest")


def repaid_amount() -> Column:
    """Amount repaid on an instalment: principal plus interest (fines excluded)."""
    return F.col("repaid_principal") + F.col("repaid_interest")


def unpaid_amount() -> Column:
    return due_amount() - repaid_amount()


def is_overdue(as_of: _dt.date = REPORT_DATE) -> Column:
    """Due before ``as_of`` and not fully repaid (amounts decide, status codes do not)."""
    return (F.col("due_date") < F.lit(as_of)) & (unpaid_amount() > 0)


def days_past_due(as_of: _dt.date = REPORT_DATE) -> Column:
    return F.datediff(F.lit(as_of), F.col("due_date"))


def dpd_bucket(dpd: Column) -> Column:
    """'1-30', '31-60', '61-90' or '90+' for a positive number of days past due."""
    return (F.when(dpd <= 30, "1-30").when(dpd <= 60, "31-60")
            .when(dpd <= 90, "61-90").otherwise("90+"))


def delinquency_bucket(dpd: Column) -> Column:
    """'current' for 0 days past due, else the overdue bucket."""
    return F.when(dpd <= 0, "current").otherwise(dpd_bucket(dpd))


def money_sum(col: Column) -> Column:
    """Exact decimal sum, cast to the report money type."""
    return F.sum(col).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)
