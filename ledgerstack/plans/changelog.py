"""Current state and point-in-time state rebuilt from appended copies and change logs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import latest_by_key, state_as_of
from ..sources.files import read_table
from .common import current_applications

ITEM_STATE_COLUMNS = ["item_id", "his_id", "loan_id", "period_no", "op_type", "repay_status",
                      "repaid_principal", "repaid_interest", "overdue_fine", "op_time"]

LATEST_APPLICATION_SQL = """
SELECT * FROM loan_apply QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""


def ods_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return current_applications(read_table(spark, folder, "loan_apply"))


CURRENT_ITEM_STATE_SQL = """
SELECT item_id, his_id, loan_id, period_no, op_type, repay_status, repaid_principal,
       repaid_interest, overdue_fine, op_time
FROM repay_plan_item_his
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY op_time DESC, his_id DESC) = 1
"""


def current_item_state(log: DataFrame) -> DataFrame:
    """Latest change per instalment by effective time (ties: larger log id).

    Log order does not matter, so a late-logged older change never replaces a
    newer one, and exact replays collapse.
    """
    return latest_by_key(log, ["item_id"], ["op_time", "his_id"]).select(*ITEM_STATE_COLUMNS)


def repay_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return current_item_state(read_table(spark, folder, "repay_plan_item_his"))


STATE_AS_OF = _dt.datetime(2024, 6, 30, 23, 59, 59, 999999)

ITEM_STATE_AS_OF_SQL = """
SELECT item_id, his_id, loan_id, period_no, op_type, repay_status, repaid_principal,
       repaid_interest, overdue_fine, op_time
FROM repay_plan_item_his WHERE op_time <= TIMESTAMP '2024-06-30 23:59:59.999999'
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY op_time DESC, his_id DESC) = 1
"""


def item_state_at(log: DataFrame, as_of: _dt.datetime = STATE_AS_OF) -> DataFrame:
    """State of each instalment in effect at ``as_of`` (including changes logged later)."""
    return state_as_of(log, ["item_id"], "op_time", as_of, ["his_id"]).select(*ITEM_STATE_COLUMNS)


def item_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return item_state_at(read_table(spark, folder, "repay_plan_item_his"))


LOGGING_DELAY_SQL = """
WITH d AS (SELECT DISTINCT his_id, op_time, created_at FROM repay_plan_item_his)
SELECT CAST(created_at AS DATE) AS log_day, count(*) AS n_changes,
       count(*) FILTER (WHERE created_at >= op_time + INTERVAL 1 DAY) AS n_late,
       max(epoch_us(created_at) - epoch_us(op_time)) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1
"""


def logging_delays(log: DataFrame) -> DataFrame:
    """Per logging day: changes logged (replays once), changes logged a day or more late, longest delay.

    Late-logged changes are what a streaming consumer must wait for; this shows
    how long the lateness allowance has to be.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("op_time"), F.col("created_at"))
    return (log.select("his_id", "op_time", "created_at").dropDuplicates(["his_id", "op_time", "created_at"])
            .groupBy(F.to_date("created_at").alias("log_day"))
            .agg(F.count("*").alias("n_changes"),
                 F.count(F.when(delay >= F.lit(86_400_000_000), 1)).alias("n_late"),
                 (F.max(delay).cast("double") / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


def change_log_latency(spark: SparkSession, folder: str) -> DataFrame:
    return logging_delays(read_table(spark, folder, "repay_plan_item_his"))
