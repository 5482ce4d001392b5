import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstack.functions.dates import ZODIAC_CUTOFF_DAYS, ZODIAC_SIGNS, week_of_year, zodiac_sign

AS_OF = "2024-09-24 12:00:00"

GOLDEN = {
    "2024-01-01": ["20240101", "2024-01-01", "1", "2024年1月第1天", "1", "2024年第1天", "1", "2024年第1周", "1",
                   "Monday", "1", "2024年第1月", "202401", "2024-01", "2024", "2024年", "202401", "2024-Q1", "1",
                   "2024年1季度", "摩羯座"],
    "2024-02-29": ["20240229", "2024-02-29", "29", "2024年2月第29天", "60", "2024年第60天", "9", "2024年第9周", "4",
                   "Thursday", "2", "2024年第2月", "202402", "2024-02", "2024", "2024年", "202401", "2024-Q1", "1",
                   "2024年1季度", "双鱼座"],
    "2024-12-29": ["20241229", "2024-12-29", "29", "2024年12月第29天", "364", "2024年第364天", "1", "2024年第1周",
                   "7", "Sunday", "12", "2024年第12月", "202412", "2024-12", "2024", "2024年", "202404", "2024-Q4",
                   "4", "2024年4季度", "摩羯座"],
    "2025-01-01": ["20250101", "2025-01-01", "1", "2025年1月第1天", "1", "2025年第1天", "1", "2025年第1周", "3",
                   "Wednesday", "1", "2025年第1月", "202501", "2025-01", "2025", "2025年", "202501", "2025-Q1", "1",
                   "2025年1季度", "摩羯座"],
}


WEEKS = [("2021-01-01", 1, 1, 53), ("2022-12-31", 53, 1, 52), ("2023-01-01", 1, 1, 52), ("2024-01-06", 1, 1, 1),
         ("2024-01-07", 2, 1, 1), ("2024-12-28", 52, 52, 52), ("2024-12-29", 1, 52, 52), ("2024-12-30", 1, 1, 1)]


def test_week_rules(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, *_ in WEEKS], "d date")
    got = df.select("d", week_of_year("d", "sunday"), week_of_year("d", "monday"),
                    week_of_year("d", "iso")).collect()
    assert sorted((r[0].isoformat(), r[1], r[2], r[3]) for r in got) == sorted(WEEKS)


def _python_week(d: dt.date, first_weekday: int) -> int:
    """Week of year: weeks start on ``first_weekday`` (0 Monday .. 6 Sunday), week 1 holds 1 January."""
    end_of_week = d + dt.timedelta(days=(first_weekday - d.weekday() - 1) % 7)
    return (end_of_week.timetuple().tm_yday + 6) // 7


def test_week_rules_match_a_direct_definition(spark):
    days = [dt.date(1999, 12, 1) + dt.timedelta(days=i) for i in range(3 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", week_of_year("d", "sunday").alias("s"), week_of_year("d", "monday").alias("m")).collect()
    for r in got:
        assert r["s"] == _python_week(r["d"], 6)
        assert r["m"] == _python_week(r["d"], 0)


def _python_sign(d: dt.date) -> str:
    m = d.month
    return ZODIAC_SIGNS[m - 1] if d.day <= ZODIAC_CUTOFF_DAYS[m - 1] else ZODIAC_SIGNS[m % 12]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1, max_size=40))
def test_zodiac_matches_cutoffs(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for r in df.select("d", zodiac_sign("d").alias("s")).collect():
        assert r["s"] == _python_sign(r["d"])


def test_zodiac_cutoff_edges_and_null(spark):
    cases = [("2024-01-19", "摩羯座"), ("2024-01-20", "水瓶座"), ("2024-12-21", "射手座"), ("2024-12-22", "摩羯座"),
             ("2024-02-29", "双鱼座"), ("2024-03-20", "双鱼座"), ("2024-03-21", "白羊座"), (None, None)]
    df = spark.createDataFrame([(dt.date.fromisoformat(d) if d else None, s) for d, s in cases], "d date, want string")
    for r in df.select(zodiac_sign("d").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_calendar_groups_cover_the_calendar_columns(spark):
    from ledgerstack.functions.dates import CALENDAR_COLUMNS, CALENDAR_GROUPS, calendar_group

    assert sum(CALENDAR_GROUPS.values(), []) == CALENDAR_COLUMNS[:21]
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    row = df.select(*calendar_group("d", "quarter"), *calendar_group("d", "weekday")).first()
    assert tuple(row) == ("202401", "2024-Q1", "1", "2024年1季度", "4", "Thursday")


def test_stamps_share_one_instant(spark):
    from ledgerstack.functions.dates import audit_stamps, load_stamps

    df = spark.range(3)
    rows = df.select(*audit_stamps(AS_OF), *load_stamps(AS_OF)).distinct().collect()
    assert [tuple(r) for r in rows] == [(AS_OF, AS_OF, AS_OF, AS_OF, "2024-09-24")]
    now = df.select(*audit_stamps(), *load_stamps()).distinct().collect()
    assert len(now) == 1 and len({now[0][0], now[0][1], now[0][2], now[0][3]}) == 1
    assert now[0][4] == now[0][0][:10]


def test_calendar_fields_of_edge_days(spark):
    from ledgerstack.plans.dimensions import calendar_fields, lending_days

    # Made-up loans: a year-end day, a leap day, a repeated day and a NULL lending time.
    loans = spark.createDataFrame(
        [(dt.datetime(2023, 12, 31, 23, 59, 59),), (dt.datetime(2024, 2, 29, 0, 0),),
         (dt.datetime(2024, 2, 29, 18, 30),), (None,)], "lend_time timestamp")
    days = lending_days(loans)
    assert days.count() == 2
    got = {r["day"].isoformat(): tuple(r)[1:] for r in calendar_fields(days, "day_of_year").collect()}
    assert got == {"2023-12-31": ("365", "2023年第365天"), "2024-02-29": ("60", "2024年第60天")}
    weekdays = {r["day"].isoformat(): r["weekDay_desc"] for r in calendar_fields(days, "weekday").collect()}
    assert weekdays == {"2023-12-31": "Sunday", "2024-02-29": "Thursday"}
