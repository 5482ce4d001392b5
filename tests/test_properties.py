"""Property tests of the core operators against brute-force Python on generated rows."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from ledgerstack.operators.versions import latest_by_key, merge_latest

BASE = dt.datetime(2024, 9, 20)
versions = st.lists(st.tuples(st.integers(1, 6), st.integers(0, 20), st.sampled_from(["a", "b", None])),
                    min_size=0, max_size=40)


def _frame(spark, rows):
    # Generated version rows: a row's content is a function of (key, time), so equal
    # (key, time) pairs are exact copies, as in an appended raw copy.
    data = [(k, BASE + dt.timedelta(hours=h), f"{k}-{h}") for k, h, _ in rows]
    return spark.createDataFrame(data, "id long, updated_at timestamp_ntz, payload string")


def _newest(rows):
    best = {}
    for k, h, _ in rows:
        best[k] = max(best.get(k, h), h)
    return sorted((k, BASE + dt.timedelta(hours=h), f"{k}-{h}") for k, h in best.items())


@settings(max_examples=20, deadline=None)
@given(versions)
def test_latest_by_key_matches_brute_force(spark, rows):
    got = sorted(tuple(r) for r in latest_by_key(_frame(spark, rows), ["id"], ["updated_at"]).collect())
    assert got == _newest(rows)


@settings(max_examples=15, deadline=None)
@given(versions, versions)
def test_merge_is_idempotent_and_order_free(spark, old, new):
    cur = latest_by_key(_frame(spark, old), ["id"], ["updated_at"])
    once = merge_latest(cur, _frame(spark, new), ["id"], ["updated_at"])
    twice = merge_latest(once, _frame(spark, new), ["id"], ["updated_at"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect()) == _newest(old + new)


rows_st = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["x", "y", None])), max_size=25)
