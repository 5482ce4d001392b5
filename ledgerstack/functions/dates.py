"""Date expressions: strict ISO parsing, zero-date handling, week rules, zodiac and calendar fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation.  The calendar fields are kept as SQL text over a date column so
that the DataFrame form and the SQL table function share one definition.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Western zodiac signs in Chinese, for months 1 to 12: a date up to and including
# the month's cut-off day takes that month's sign, later dates the next month's.
ZODIAC_SIGNS = ["摩羯座", "水瓶座", "双鱼座", "白羊座", "金牛座", "双子座",
                "巨蟹座", "狮子座", "处女座", "天秤座", "天蝎座", "射手座"]
ZODIAC_CUTOFF_DAYS = [19, 18, 20, 19, 20, 21, 22, 22, 22, 23, 22, 21]
ZODIAC_UNKNOWN = "未知星座"

# Text markers that stand for "no date" in raw date columns.
NO_EXPIRY_MARKER = "长期"
ZERO_DATE_PREFIX = "0000-00-00"

WEEK_RULES = ("sunday", "monday", "iso")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- parsing
def is_iso_date(col: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and names a real calendar day."""
    c = _col(col)
    return (c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()) & c.isNotNull()


def parse_iso_date(col: Column | str, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly.

    Lenient mode gives NULL for invalid text; strict mode fails the query on the
    first invalid or NULL value, as a loader that must not guess would.
    ``'2024-1-5'`` and ``'2023-02-29'`` are invalid in both modes.
    """
    c = _col(col)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    ok = is_iso_date(c)
    if not strict:
        return F.when(ok, parsed)
    return F.when(ok, parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid yyyy-MM-dd date: "),
                               F.coalesce(c, F.lit("NULL")))).cast("date"))


def zero_date_to_null(col: Column | str, strict: bool = True) -> Column:
    """Raw text date to ``date``: NULL, empty, no-expiry and zero dates become NULL.

    Any other text must be a valid ``yyyy-MM-dd`` day; in strict mode anything
    else fails the job, otherwise it becomes NULL.  No trimming is done.
    """
    c = _col(col)
    empty = c.isNull() | (c == "") | (c == NO_EXPIRY_MARKER) | c.startswith(ZERO_DATE_PREFIX)
    return F.when(empty, F.lit(None).cast("date")).otherwise(parse_iso_date(c, strict=strict))


def zero_timestamp_to_null(col: Column | str) -> Column:
    """Raw text timestamp to ``timestamp_ntz`` with all-zero values as NULL."""
    c = _col(col)
    return F.when(~c.startswith(ZERO_DATE_PREFIX), F.to_timestamp_ntz(c))


def parse_date_literal(value: str | _dt.date) -> _dt.date:
    """Driver-side strict parse of a date parameter (``yyyy-MM-dd`` or a date)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if value is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(f"invalid yyyy-MM-dd date: {value!r}")
    return _dt.datetime.strptime(value, "%Y-%m-%d").date()


def ntz_literal(value: _dt.datetime | _dt.date | str) -> Column:
    """A zone-less timestamp literal.

    Built from text, so neither the Python process's zone nor the session zone
    shifts it (a ``datetime`` passed to ``lit`` becomes a zoned timestamp).
    """
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_range(col: Column | str, day: str | _dt.date) -> Column:
    """Half-open test ``day 00:00 <= col < day+1 00:00``; NULL never matches.

    Written as a range on the bare column so the source can push it down.
    """
    d = parse_date_literal(day)
    start = _dt.datetime.combine(d, _dt.time())
    end = start + _dt.timedelta(days=1)
    c = _col(col)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


# ---------------------------------------------------------------- weeks
def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def week_sql(d: str, rule: str = "sunday") -> str:
    """SQL for the week-of-year number of date expression ``d`` under a week rule.

    ``sunday``: weeks start on Sunday and week 1 holds 1 January, so the last days
    of December can be week 1 of the next year.  ``monday``: the same with Monday
    starts.  ``iso``: ISO-8601 weeks.  Each counts the days up to the end of the
    date's week, so the week holding 1 January is week 1.
    """
    if rule == "sunday":
        return f"CAST(div(dayofyear(date_add({d}, 7 - dayofweek({d}))) + 6, 7) AS INT)"
    if rule == "monday":
        return f"CAST(div(dayofyear(date_add({d}, 6 - weekday({d}))) + 6, 7) AS INT)"
    if rule == "iso":
        return f"weekofyear({d})"
    raise ValueError(f"unknown week rule {rule!r}; use one of {WEEK_RULES}")


def week_of_year(date_col: str, rule: str = "sunday") -> Column:
    """Week-of-year number of the date column named ``date_col`` under ``rule``."""
    return F.expr(week_sql(_ref(date_col), rule))


# ---------------------------------------------------------------- zodiac
def _sql_array(values) -> str:
    return "array(" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values) + ")"


def zodiac_month_day_sql(month: str, day: str) -> str:
    """SQL for the zodiac sign of a month number and day; unknown outside months 1-12."""
    signs, cuts = _sql_array(ZODIAC_SIGNS), _sql_array(ZODIAC_CUTOFF_DAYS)
    return (f"CASE WHEN {month} IS NULL OR {day} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN {month} NOT BETWEEN 1 AND 12 THEN '{ZODIAC_UNKNOWN}' "
            f"WHEN {day} <= element_at({cuts}, {month}) THEN element_at({signs}, {month}) "
            f"ELSE element_at({signs}, {month} % 12 + 1) END")


def zodiac_sql(d: str) -> str:
    """SQL for the zodiac sign of date expression ``d``; NULL date gives NULL."""
    return zodiac_month_day_sql(f"month({d})", f"dayofmonth({d})")


def zodiac_sign(date_col: str) -> Column:
    """Chinese zodiac sign name of the date column named ``date_col``."""
    return F.expr(zodiac_sql(_ref(date_col)))


# ---------------------------------------------------------------- stamps
def stamp_literal(as_of: str | _dt.datetime | None, fmt: str = "yyyy-MM-dd HH:mm:ss") -> str:
    """SQL for a load stamp: ``as_of`` formatted, or the query's current time if None."""
    if as_of is None:
        return f"date_format(current_timestamp(), '{fmt}')"
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return f"date_format(TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}', '{fmt}')"


def audit_stamps(as_of: str | _dt.datetime | None = None) -> list[Column]:
    """``create_time``, ``update_time`` and ``etl_time``: one shared stamp to the second."""
    s = stamp_literal(as_of)
    return [F.expr(s).alias(n) for n in ("create_time", "update_time", "etl_time")]


def load_stamps(as_of: str | _dt.datetime | None = None) -> list[Column]:
    """``etl_time`` (``yyyy-MM-dd HH:mm:ss``) and ``partition_date`` (``yyyy-MM-dd``) of ``as_of``."""
    return [F.expr(stamp_literal(as_of)).alias("etl_time"),
            F.expr(stamp_literal(as_of, "yyyy-MM-dd")).alias("partition_date")]


# ---------------------------------------------------------------- calendar
def calendar_sql_columns(d: str, week_rule: str = "sunday") -> list[tuple[str, str]]:
    """The 21 calendar fields of date expression ``d`` as (name, SQL) pairs, all strings.

    Numbers are unpadded decimals; labels pair the calendar year with the number,
    so the week label of 29-31 December can read week 1 of the same year.
    ``quarterId`` is the year followed by the two-digit quarter.
    """
    y = f"date_format({d}, 'yyyy')"
    wk = week_sql(d, week_rule)
    q = f"quarter({d})"
    return [
        ("dateId", f"date_format({d}, 'yyyyMMdd')"),
        ("date_desc", f"date_format({d}, 'yyyy-MM-dd')"),
        ("day_of_month", f"CAST(dayofmonth({d}) AS STRING)"),
        ("day_of_month_desc", f"concat({y}, '年', month({d}), '月第', dayofmonth({d}), '天')"),
        ("day_of_year", f"CAST(dayofyear({d}) AS STRING)"),
        ("day_of_year_desc", f"concat({y}, '年第', dayofyear({d}), '天')"),
        ("week_of_year", f"CAST({wk} AS STRING)"),
        ("week_of_year_desc", f"concat({y}, '年第', {wk}, '周')"),
        ("weekDayId", f"CAST(weekday({d}) + 1 AS STRING)"),
        ("weekDay_desc", f"date_format({d}, 'EEEE')"),
        ("month_of_year", f"CAST(month({d}) AS STRING)"),
        ("month_of_year_desc", f"concat({y}, '年第', month({d}), '月')"),
        ("monthId", f"date_format({d}, 'yyyyMM')"),
        ("month_desc", f"date_format({d}, 'yyyy-MM')"),
        ("yearId", f"CAST(year({d}) AS STRING)"),
        ("year_desc", f"concat(year({d}), '年')"),
        ("quarterId", f"concat({y}, lpad(CAST({q} AS STRING), 2, '0'))"),
        ("quarter_desc", f"concat({y}, '-Q', {q})"),
        ("quarter_of_year", f"CAST({q} AS STRING)"),
        ("quarter_of_year_desc", f"concat({y}, '年', {q}, '季度')"),
        ("star_sign", zodiac_sql(d)),
    ]


CALENDAR_COLUMNS = [name for name, _ in calendar_sql_columns("d")] + [
    "create_time", "update_time", "etl_time"]


def calendar_columns(date_col: str, week_rule: str = "sunday",
                     as_of: str | _dt.datetime | None = None) -> list[Column]:
    """All 24 calendar columns for the date column named ``date_col``."""
    cols = [F.expr(sql).alias(name) for name, sql in calendar_sql_columns(_ref(date_col), week_rule)]
    return cols + audit_stamps(as_of)


# Calendar fields grouped by what they describe.
CALENDAR_GROUPS = {
    "date_keys": ["dateId", "date_desc"],
    "day_of_month": ["day_of_month", "day_of_month_desc"],
    "day_of_year": ["day_of_year", "day_of_year_desc"],
    "week": ["week_of_year", "week_of_year_desc"],
    "weekday": ["weekDayId", "weekDay_desc"],
    "month": ["month_of_year", "month_of_year_desc", "monthId", "month_desc"],
    "year": ["yearId", "year_desc"],
    "quarter": ["quarterId", "quarter_desc", "quarter_of_year", "quarter_of_year_desc"],
    "zodiac": ["star_sign"],
}


def calendar_group(date_col: str, group: str, week_rule: str = "sunday") -> list[Column]:
    """The calendar fields of one group (see ``CALENDAR_GROUPS``) for the date column ``date_col``."""
    wanted = CALENDAR_GROUPS[group]
    return [F.expr(sql).alias(name) for name, sql in calendar_sql_columns(_ref(date_col), week_rule)
            if name in wanted]


def quarter_desc(col: Column | str) -> Column:
    """``'YYYY-Qn'`` label of a date or timestamp."""
    c = _col(col)
    return F.concat(F.date_format(c, "yyyy"), F.lit("-Q"), F.quarter(c))


def month_key(col: Column | str) -> Column:
    """``'yyyy-MM'`` label of a date or timestamp."""
    return F.date_format(_col(col), "yyyy-MM")
