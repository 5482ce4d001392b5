import datetime as dt

import pytest

from ledgerstack.functions.dates import is_iso_date, parse_iso_date, zero_date_to_null


def test_iso_date_validation(spark):
    values = ["2024-01-05", "2024-1-5", "2023-02-29", "2024-02-29", "0000-00-00", "", "长期", " 2024-01-05",
              "2024-01-05 ", "2024/01/05", "20240105", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["ok"], r["d"]) for r in df.select("v", is_iso_date("v").alias("ok"),
                                                        parse_iso_date("v").alias("d")).collect()}
    assert got["2024-01-05"] == (True, dt.date(2024, 1, 5))
    assert got["2024-02-29"] == (True, dt.date(2024, 2, 29))
    for bad in values[1:]:
        if bad not in ("2024-02-29",) and bad is not None:
            assert got[bad][0] is False and got[bad][1] is None, bad


def test_strict_parse_fails_on_invalid(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-1-5",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_iso_date("v", strict=True)).collect()


def test_zero_date_to_null(spark):
    rows = [("2031-09-24", dt.date(2031, 9, 24)), ("0000-00-00", None), ("0000-00-00 00:00:00", None),
            ("", None), ("长期", None), (None, None)]
    df = spark.createDataFrame(rows, "v string, want date")
    for r in df.select(zero_date_to_null("v").alias("got"), "want").collect():
        assert r["got"] == r["want"]
    with pytest.raises(Exception):
        spark.createDataFrame([("2024-13-01",)], "v string").select(zero_date_to_null("v")).collect()


def test_zero_timestamps_become_null(spark):
    from ledgerstack.functions.dates import zero_timestamp_to_null

    df = spark.createDataFrame([("2024-09-24 10:11:12",), ("0000-00-00 00:00:00",), ("0000-00-00",), (None,)],
                               "v string")
    got = [r[0] for r in df.select(zero_timestamp_to_null("v")).collect()]
    assert got == [dt.datetime(2024, 9, 24, 10, 11, 12), None, None, None]
