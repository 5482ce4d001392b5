"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for file in os.listdir(folder):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return con


def _norm(v, places=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places - max(0, int(math.log10(abs(v) or 1))))
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(
            decimal.Decimal("0.01")) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(folder, sql):
    return [tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()]


def assert_same(df, folder, sql):
    got = Counter(rows_of(df))
    want = Counter(duck_rows(folder, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
