"""Version handling for appended raw copies and change logs.

Raw copies are appended, so one key can hold several versions and exact
copies.  ``latest_by_key`` keeps the newest version per key with a ranked
window limited to rank 1; Spark plans this as a per-partition top-1 before the
shuffle (``WindowGroupLimit``), so a key with many versions is reduced on the
map side and only one row per key and partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ..functions.dates import ntz_literal


def _order(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order_by]


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first row in ``order_by`` (names sort descending, newest first)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def merge_latest(current: DataFrame, changes: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str | Column]) -> DataFrame:
    """Upsert ``changes`` into ``current`` by key, keeping the newest version of each key.

    Keys only in ``current`` stay, new keys are inserted and shared keys take the
    newest version.  The result depends only on the set of versions seen, so
    applying the same changes twice changes nothing.
    """
    return latest_by_key(current.unionByName(changes), keys, order_by)


def state_as_of(log: DataFrame, keys: Sequence[str], time_col: str, as_of,
                tie_breakers: Sequence[str] = ()) -> DataFrame:
    """State per key in effect at ``as_of``: the newest log row with ``time_col <= as_of``."""
    kind = log.schema[time_col].dataType
    bound = ntz_literal(as_of) if isinstance(kind, TimestampNTZType) else F.lit(as_of).cast(kind)
    cut = log.where(F.col(time_col) <= bound)
    return latest_by_key(cut, keys, [time_col, *tie_breakers])
