"""Dimension tables and per-row date/text queries over the borrower and lookup tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.credit import REPORT_DATE
from ..functions.dates import (CALENDAR_GROUPS, NO_EXPIRY_MARKER, audit_stamps, calendar_group, is_iso_date,
                               parse_iso_date, week_of_year, zero_date_to_null, zodiac_sign as zodiac_expr)
from ..functions.text import lower_tail as lower_tail_expr
from ..functions.text import trim_ws
from ..operators.calendar import calendar_from_dates, date_bounds, date_spine, register_calendar_function
from ..operators.joins import unique_by
from ..sources.files import read_table
from .common import city_places

# ------------------------------------------------------------------ cities
CITY_DIMENSION_SQL = """
WITH prov AS (SELECT * FROM dict_provinces
              QUALIFY row_number() OVER (PARTITION BY province_code ORDER BY id) = 1)
SELECT c.city_code,
       regexp_replace(c.city_name, '^[\\s\\x{3000}]+|[\\s\\x{3000}]+$', '', 'g') AS city_name,
       c.city_level, c.province_code, p.province_name, p.region_name
FROM dict_citys c LEFT JOIN prov p ON p.province_code = c.province_code
"""


def city_dimension(dict_citys: DataFrame, dict_provinces: DataFrame) -> DataFrame:
    """One row per city: trimmed name, level, province code and the province's names."""
    provinces = unique_by(dict_provinces.select("province_code", "province_name", "region_name", "id"),
                          "province_code", "id").drop("id")
    return (dict_citys.join(provinces, "province_code", "left")
            .select("city_code", trim_ws("city_name").alias("city_name"), "city_level",
                    "province_code", "province_name", "region_name"))


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    return city_dimension(read_table(spark, folder, "dict_citys"), read_table(spark, folder, "dict_provinces"))


# ------------------------------------------------------------------ users
def age_on(birth: str, as_of: _dt.date | Column) -> Column:
    """Whole years from the date column ``birth`` to ``as_of``."""
    b, t = F.col(birth), F.lit(as_of)
    before_birthday = (F.month(b) > F.month(t)) | ((F.month(b) == F.month(t)) & (F.dayofmonth(b) > F.dayofmonth(t)))
    return (F.year(t) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def user_dimension(users: DataFrame, places: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Clean borrower dimension: trimmed name, normalised gender, parsed ID expiry, age, places."""
    g = F.upper(trim_ws("gender"))
    place = places.select("city_code", "city_name", "province_name", "region_name")
    return (users.join(place, "city_code", "left")
            .select("user_id", "user_no", trim_ws("real_name").alias("real_name"),
                    F.when(g.isin("M", "F"), g).alias("gender"),
                    "birth_date", age_on("birth_date", as_of).alias("age"),
                    "monthly_income", "register_channel_id",
                    zero_date_to_null("id_expire_date").alias("id_expire_date"),
                    F.coalesce(F.col("id_expire_date") == NO_EXPIRY_MARKER, F.lit(False)).alias("never_expires"),
                    "city_name", "province_name", "region_name"))


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    places = city_places(read_table(spark, folder, "dict_citys"), read_table(spark, folder, "dict_provinces"))
    return user_dimension(read_table(spark, folder, "user_det"), places)


# ------------------------------------------------------------------ managers
MANAGER_DIMENSION_SQL = """
WITH prov AS (SELECT * FROM dict_provinces
              QUALIFY row_number() OVER (PARTITION BY province_code ORDER BY id) = 1),
city AS (SELECT * FROM dict_citys QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY id) = 1),
place AS (SELECT c.city_code,
                 regexp_replace(c.city_name, '^[\\s\\x{3000}]+|[\\s\\x{3000}]+$', '', 'g') AS city_name,
                 p.province_name, p.region_name
          FROM city c LEFT JOIN prov p ON p.province_code = c.province_code)
SELECT m.id, m.manager_no,
       regexp_replace(m.manager_name, '^[\\s\\x{3000}]+|[\\s\\x{3000}]+$', '', 'g') AS manager_name,
       m.channel_id, ch.name AS channel_name, pl.city_name, pl.province_name, pl.region_name,
       m.status = 1 AS is_active,
       CAST(coalesce(m.leave_date, DATE '2024-09-30') - m.hire_date AS INTEGER) AS tenure_days
FROM com_manager_info m
LEFT JOIN channel_info ch ON ch.id = m.channel_id
LEFT JOIN place pl ON pl.city_code = m.city_code
"""


def manager_dimension(managers: DataFrame, channels: DataFrame, places: DataFrame,
                      as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Account managers with channel, city, province and region names, activity and tenure."""
    ch = channels.select(F.col("id").alias("channel_id"), F.col("name").alias("channel_name"))
    place = places.select("city_code", "city_name", "province_name", "region_name")
    return (managers.join(ch, "channel_id", "left")
            .join(place, "city_code", "left")
            .select("id", "manager_no", trim_ws("manager_name").alias("manager_name"),
                    "channel_id", "channel_name", "city_name", "province_name", "region_name",
                    (F.col("status") == 1).alias("is_active"),
                    F.datediff(F.coalesce(F.col("leave_date"), F.lit(as_of)), F.col("hire_date"))
                    .cast("int").alias("tenure_days")))


def dim_manager(spark: SparkSession, folder: str) -> DataFrame:
    places = city_places(read_table(spark, folder, "dict_citys"), read_table(spark, folder, "dict_provinces"))
    return manager_dimension(read_table(spark, folder, "com_manager_info"),
                             read_table(spark, folder, "channel_info"), places)


# ------------------------------------------------------------------ per-row functions
def user_zodiac(users: DataFrame) -> DataFrame:
    """Zodiac sign of each borrower's birth date."""
    return users.select("user_id", zodiac_expr("birth_date").alias("star_sign"))


def zodiac_sign(spark: SparkSession, folder: str) -> DataFrame:
    return user_zodiac(read_table(spark, folder, "user_det"))


def channel_code_tails(channels: DataFrame) -> DataFrame:
    return channels.select("id", lower_tail_expr("channel_code").alias("code_tail"))


def lower_tail(spark: SparkSession, folder: str) -> DataFrame:
    return channel_code_tails(read_table(spark, folder, "channel_info"))


def check_iso_dates(values: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL texts of ``column`` with whether each is a strict ``yyyy-MM-dd`` day."""
    v = values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return v.select("value", is_iso_date("value").alias("valid"), parse_iso_date("value").alias("parsed"))


def parse_iso_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return check_iso_dates(read_table(spark, folder, "user_det"), "id_expire_date")


def expiry_dates(users: DataFrame) -> DataFrame:
    """ID expiry text to date: NULL for no date markers; any other invalid text fails the job."""
    return users.select("user_id", F.col("id_expire_date").alias("id_expire_date_raw"),
                        zero_date_to_null("id_expire_date", strict=True).alias("id_expire_date"))


def zero_date_to_null_query(spark: SparkSession, folder: str) -> DataFrame:
    return expiry_dates(read_table(spark, folder, "user_det"))


# ------------------------------------------------------------------ calendar queries
WEEK_NUMBERS_SQL = """
SELECT DISTINCT due_date AS day,
       CAST((dayofyear(due_date + CAST(7 - dayofweek(due_date) - 1 AS INTEGER)) + 6) // 7 AS INTEGER) AS week_sunday,
       CAST((dayofyear(due_date + CAST(7 - isodow(due_date) AS INTEGER)) + 6) // 7 AS INTEGER) AS week_monday,
       CAST(weekofyear(due_date) AS INTEGER) AS week_iso
FROM repay_plan_item
"""


def week_numbers(dates: DataFrame, column: str) -> DataFrame:
    """Week of year of each distinct date under the Sunday, Monday and ISO rules."""
    d = dates.select(F.col(column).alias("day")).where(F.col("day").isNotNull()).distinct()
    return d.select("day", week_of_year("day", "sunday").alias("week_sunday"),
                    week_of_year("day", "monday").alias("week_monday"),
                    week_of_year("day", "iso").cast("int").alias("week_iso"))


def cal_week(spark: SparkSession, folder: str) -> DataFrame:
    return week_numbers(read_table(spark, folder, "repay_plan_item"), "due_date")


DUE_DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS day
FROM (SELECT min(due_date) AS lo, max(due_date) AS hi FROM repay_plan_item) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
"""


def date_spine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last instalment due date."""
    lo, hi = date_bounds(read_table(spark, folder, "repay_plan_item"), "due_date")
    if lo is None:
        return spark.range(0).select(F.lit(None).cast("date").alias("day"))
    return date_spine(spark, lo, hi, "day")


CALENDAR_AS_OF = "2024-09-24 12:00:00"


def calendar_rows_query(spark: SparkSession, folder: str, week_rule: str = "monday",
                        as_of: str = CALENDAR_AS_OF) -> DataFrame:
    """Calendar dimension over the instalment due-date range."""
    days = date_spine_query(spark, folder)
    return calendar_from_dates(days, "day", week_rule, as_of)


# ------------------------------------------------------------------ reference SQL (DuckDB)
_TRIM = "regexp_replace({c}, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g')"
_ISO_OK = ("(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
           "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)")
_ZODIAC = """CASE
  WHEN {d} IS NULL THEN NULL
  WHEN day({d}) <= [19, 18, 20, 19, 20, 21, 22, 22, 22, 23, 22, 21][month({d})]
    THEN ['摩羯座', '水瓶座', '双鱼座', '白羊座', '金牛座', '双子座', '巨蟹座', '狮子座', '处女座', '天秤座', '天蝎座', '射手座'][month({d})]
  ELSE ['摩羯座', '水瓶座', '双鱼座', '白羊座', '金牛座', '双子座', '巨蟹座', '狮子座', '处女座', '天秤座', '天蝎座', '射手座'][month({d}) % 12 + 1]
END"""

USER_ZODIAC_SQL = f"SELECT user_id, {_ZODIAC.format(d='birth_date')} AS star_sign FROM user_det"

CODE_TAIL_SQL = """
SELECT id, CASE WHEN channel_code IS NULL THEN NULL
                ELSE concat(left(channel_code, 1), lower(substr(channel_code, 2))) END AS code_tail
FROM channel_info
"""

ISO_DATE_CHECK_SQL = f"""
SELECT value, {_ISO_OK.format(c='value')} AS valid,
       CASE WHEN {_ISO_OK.format(c='value')} THEN CAST(try_strptime(value, '%Y-%m-%d') AS DATE) END AS parsed
FROM (SELECT DISTINCT id_expire_date AS value FROM user_det WHERE id_expire_date IS NOT NULL)
"""

_EXPIRY = ("CASE WHEN {c} IS NULL OR {c} = '' OR {c} = '长期' OR starts_with({c}, '0000-00-00') THEN NULL "
           "ELSE CAST(strptime({c}, '%Y-%m-%d') AS DATE) END")

EXPIRY_DATE_SQL = f"""
SELECT user_id, id_expire_date AS id_expire_date_raw, {_EXPIRY.format(c='id_expire_date')} AS id_expire_date
FROM user_det
"""

USER_DIMENSION_SQL = f"""
WITH prov AS (SELECT * FROM dict_provinces
              QUALIFY row_number() OVER (PARTITION BY province_code ORDER BY id) = 1),
city AS (SELECT * FROM dict_citys QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY id) = 1),
place AS (SELECT c.city_code, {_TRIM.format(c='c.city_name')} AS city_name, p.province_name, p.region_name
          FROM city c LEFT JOIN prov p ON p.province_code = c.province_code)
SELECT u.user_id, u.user_no, {_TRIM.format(c='u.real_name')} AS real_name,
       CASE WHEN upper({_TRIM.format(c='u.gender')}) IN ('M', 'F') THEN upper({_TRIM.format(c='u.gender')}) END AS gender,
       u.birth_date,
       CAST(2024 - year(u.birth_date)
            - CASE WHEN month(u.birth_date) > 9 OR (month(u.birth_date) = 9 AND day(u.birth_date) > 30)
                   THEN 1 ELSE 0 END AS INTEGER) AS age,
       u.monthly_income, u.register_channel_id,
       {_EXPIRY.format(c='u.id_expire_date')} AS id_expire_date,
       coalesce(u.id_expire_date = '长期', false) AS never_expires,
       pl.city_name, pl.province_name, pl.region_name
FROM user_det u LEFT JOIN place pl ON pl.city_code = u.city_code
"""

CALENDAR_MONDAY_SQL = f"""
WITH d AS (
  SELECT CAST(g AS DATE) AS d
  FROM (SELECT min(due_date) AS lo, max(due_date) AS hi FROM repay_plan_item) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g)),
w AS (SELECT d, CAST((dayofyear(d + CAST(7 - isodow(d) AS INTEGER)) + 6) // 7 AS INTEGER) AS wk FROM d)
SELECT strftime(d, '%Y%m%d') AS dateId, strftime(d, '%Y-%m-%d') AS date_desc,
       CAST(day(d) AS VARCHAR) AS day_of_month,
       concat(strftime(d, '%Y'), '年', month(d), '月第', day(d), '天') AS day_of_month_desc,
       CAST(dayofyear(d) AS VARCHAR) AS day_of_year,
       concat(strftime(d, '%Y'), '年第', dayofyear(d), '天') AS day_of_year_desc,
       CAST(wk AS VARCHAR) AS week_of_year, concat(strftime(d, '%Y'), '年第', wk, '周') AS week_of_year_desc,
       CAST(isodow(d) AS VARCHAR) AS weekDayId, dayname(d) AS weekDay_desc,
       CAST(month(d) AS VARCHAR) AS month_of_year, concat(strftime(d, '%Y'), '年第', month(d), '月') AS month_of_year_desc,
       strftime(d, '%Y%m') AS monthId, strftime(d, '%Y-%m') AS month_desc,
       CAST(year(d) AS VARCHAR) AS yearId, concat(year(d), '年') AS year_desc,
       concat(strftime(d, '%Y'), '0', quarter(d)) AS quarterId, concat(strftime(d, '%Y'), '-Q', quarter(d)) AS quarter_desc,
       CAST(quarter(d) AS VARCHAR) AS quarter_of_year, concat(strftime(d, '%Y'), '年', quarter(d), '季度') AS quarter_of_year_desc,
       {_ZODIAC.format(d='d')} AS star_sign,
       '2024-09-24 12:00:00' AS create_time, '2024-09-24 12:00:00' AS update_time, '2024-09-24 12:00:00' AS etl_time
FROM w
"""


# ------------------------------------------------------------------ calendar as SQL and as a stored dimension
def lending_period(spark: SparkSession, folder: str) -> tuple[_dt.date, _dt.date]:
    """First application day to last instalment due day: the span the calendar must cover."""
    start = read_table(spark, folder, "loan_apply").agg(F.min(F.to_date("apply_time"))).first()[0]
    _, end = date_bounds(read_table(spark, folder, "repay_plan_item"), "due_date")
    return start, end


def calendar_sql_function_query(spark: SparkSession, folder: str, as_of: str = CALENDAR_AS_OF) -> DataFrame:
    """Calendar rows over the lending period through the SQL table function ``date_udtf``."""
    start, end = lending_period(spark, folder)
    name = register_calendar_function(spark, "date_udtf", "sunday", as_of)
    return spark.sql(f"SELECT * FROM {name}(:s, :e)", args={"s": start.isoformat(), "e": end.isoformat()})


def dim_calendar_job(spark: SparkSession, start, end, table: str, week_rule: str = "sunday",
                     as_of: str | _dt.datetime | None = None, hive_text: bool = True) -> DataFrame:
    """Store the calendar dimension for ``start``..``end`` in ``table`` and read it back.

    By default the table is Hive delimited text, as the dimension layer is
    shared with Hive readers; otherwise a managed Parquet table.
    """
    from ..sources.sinks import overwrite_table, write_hive_text_table

    rows = calendar_from_dates(date_spine(spark, start, end, "day"), "day", week_rule, as_of)
    return write_hive_text_table(rows, table) if hive_text else overwrite_table(rows, table)


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over the lending period, stored as ``dim_calendar`` and read back."""
    from ..session import new_database, qualified

    start, end = lending_period(spark, folder)
    return dim_calendar_job(spark, start, end, qualified(new_database(spark, "dim"), "dim_calendar"),
                            as_of=CALENDAR_AS_OF)


CALENDAR_LENDING_PERIOD_SQL = CALENDAR_MONDAY_SQL.replace(
    "FROM (SELECT min(due_date) AS lo, max(due_date) AS hi FROM repay_plan_item) b",
    "FROM (SELECT (SELECT CAST(min(apply_time) AS DATE) FROM loan_apply) AS lo, "
    "(SELECT max(due_date) FROM repay_plan_item) AS hi) b").replace(
    "CAST((dayofyear(d + CAST(7 - isodow(d) AS INTEGER)) + 6) // 7 AS INTEGER) AS wk",
    "CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) + 6) // 7 AS INTEGER) AS wk")


# ------------------------------------------------------------------ calendar field groups over lending days
def lending_days(loans: DataFrame) -> DataFrame:
    """Distinct days on which at least one loan was lent (a partial-then-final hash aggregate)."""
    return loans.select(F.to_date("lend_time").alias("day")).where(F.col("day").isNotNull()).distinct()


def calendar_fields(days: DataFrame, group: str, column: str = "day", week_rule: str = "sunday") -> DataFrame:
    """Each date with the calendar fields of one group (see ``CALENDAR_GROUPS``)."""
    return days.select(column, *calendar_group(column, group, week_rule))


def _lending_day_fields(spark: SparkSession, folder: str, group: str) -> DataFrame:
    return calendar_fields(lending_days(read_table(spark, folder, "loan_credit")), group)


def cal_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compact day key and ISO label of every lending day."""
    return _lending_day_fields(spark, folder, "date_keys")


def cal_day_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Day of month and its label for every lending day."""
    return _lending_day_fields(spark, folder, "day_of_month")


def cal_day_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Day of year and its label for every lending day."""
    return _lending_day_fields(spark, folder, "day_of_year")


def cal_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday number (Monday 1 to Sunday 7) and English name of every lending day."""
    return _lending_day_fields(spark, folder, "weekday")


def cal_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month number, month key and the two month labels of every lending day."""
    return _lending_day_fields(spark, folder, "month")


def cal_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year and year label of every lending day."""
    return _lending_day_fields(spark, folder, "year")


def cal_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter key, quarter number and the two quarter labels of every lending day."""
    return _lending_day_fields(spark, folder, "quarter")


def calendar_days_stamped(days: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Day keys with the three audit stamps, all taken from one instant."""
    return days.select("day", *calendar_group("day", "date_keys"), *audit_stamps(as_of))


def audit_stamps_query(spark: SparkSession, folder: str, as_of: str = CALENDAR_AS_OF) -> DataFrame:
    """Lending days with their day keys and the create, update and ETL stamps of one load."""
    return calendar_days_stamped(lending_days(read_table(spark, folder, "loan_credit")), as_of)


# DuckDB expressions for the calendar fields of date ``{d}``, in column order (Sunday week rule).
_CALENDAR_FIELDS_DUCKDB = {
    "dateId": "strftime({d}, '%Y%m%d')",
    "date_desc": "strftime({d}, '%Y-%m-%d')",
    "day_of_month": "CAST(day({d}) AS VARCHAR)",
    "day_of_month_desc": "concat(strftime({d}, '%Y'), '年', month({d}), '月第', day({d}), '天')",
    "day_of_year": "CAST(dayofyear({d}) AS VARCHAR)",
    "day_of_year_desc": "concat(strftime({d}, '%Y'), '年第', dayofyear({d}), '天')",
    "weekDayId": "CAST(isodow({d}) AS VARCHAR)",
    "weekDay_desc": "dayname({d})",
    "month_of_year": "CAST(month({d}) AS VARCHAR)",
    "month_of_year_desc": "concat(strftime({d}, '%Y'), '年第', month({d}), '月')",
    "monthId": "strftime({d}, '%Y%m')",
    "month_desc": "strftime({d}, '%Y-%m')",
    "yearId": "CAST(year({d}) AS VARCHAR)",
    "year_desc": "concat(year({d}), '年')",
    "quarterId": "concat(strftime({d}, '%Y'), '0', quarter({d}))",
    "quarter_desc": "concat(strftime({d}, '%Y'), '-Q', quarter({d}))",
    "quarter_of_year": "CAST(quarter({d}) AS VARCHAR)",
    "quarter_of_year_desc": "concat(strftime({d}, '%Y'), '年', quarter({d}), '季度')",
}

_LENDING_DAYS_DUCKDB = "(SELECT DISTINCT CAST(lend_time AS DATE) AS day FROM loan_credit WHERE lend_time IS NOT NULL)"


def lending_day_fields_sql(group: str) -> str:
    """DuckDB reference SQL: lending days with the calendar fields of one group."""
    fields = ", ".join(f"{_CALENDAR_FIELDS_DUCKDB[n].format(d='day')} AS {n}" for n in CALENDAR_GROUPS[group])
    return f"SELECT day, {fields} FROM {_LENDING_DAYS_DUCKDB} t"


DAY_KEYS_SQL = lending_day_fields_sql("date_keys")
DAY_OF_MONTH_SQL = lending_day_fields_sql("day_of_month")
DAY_OF_YEAR_SQL = lending_day_fields_sql("day_of_year")
WEEKDAY_SQL = lending_day_fields_sql("weekday")
MONTH_FIELDS_SQL = lending_day_fields_sql("month")
YEAR_FIELDS_SQL = lending_day_fields_sql("year")
QUARTER_FIELDS_SQL = lending_day_fields_sql("quarter")
STAMPED_DAYS_SQL = DAY_KEYS_SQL.replace(
    " FROM (SELECT DISTINCT",
    ", '2024-09-24 12:00:00' AS create_time, '2024-09-24 12:00:00' AS update_time,"
    " '2024-09-24 12:00:00' AS etl_time FROM (SELECT DISTINCT", 1)
