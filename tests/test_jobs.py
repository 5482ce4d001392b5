import datetime as dt
import functools
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerstack.session import new_database, qualified
from ledgerstack.sources.files import FolderSource
from ledgerstack.sources.sinks import append_table, insert_overwrite_partitions, write_hive_text_table

T = dt.datetime


def _apps(spark):
    # Made-up application rows: versions of one id, an exact copy, and a NULL update time.
    rows = [(1, "A1", T(2024, 9, 23, 10), 0), (1, "A1", T(2024, 9, 24, 9), 1), (2, "A2", T(2024, 9, 24, 0), 0),
            (2, "A2", T(2024, 9, 24, 0), 0), (3, "A3", T(2024, 9, 24, 23, 59, 59, 999999), 2),
            (4, "A4", T(2024, 9, 25), 0), (5, "A5", None, 0), (6, "A6", T(2024, 9, 20), 3)]
    return spark.createDataFrame(rows, "id long, apply_no string, updated_at timestamp_ntz, apply_status int")


@pytest.fixture
def source(spark, tmp_path):
    folder = str(tmp_path / "src")
    _apps(spark).write.parquet(f"{folder}/loan_apply.parquet")
    spark.createDataFrame([(1, "x "), (2, None)], "id long, name string").write.parquet(f"{folder}/dict_a.parquet")
    return FolderSource(spark, folder)


def test_append_by_name_and_rejects_extra_columns(spark):
    t = qualified(new_database(spark, "t"), "t")
    df = spark.createDataFrame([(1, "a")], "id long, s string")
    append_table(df, t)
    append_table(df.select("s", "id"), t)
    with pytest.raises(Exception):
        append_table(df.withColumn("extra", F.lit(1)), t)
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(1, "a"), (1, "a")]


def test_partition_overwrite_keeps_other_partitions(spark):
    t = qualified(new_database(spark, "t"), "p")
    df = spark.createDataFrame([(1, "d1"), (2, "d1")], "id long, partition_date string")
    insert_overwrite_partitions(df, t, ["partition_date"])
    insert_overwrite_partitions(spark.createDataFrame([(3, "d2")], "id long, partition_date string"), t)
    insert_overwrite_partitions(spark.createDataFrame([(4, "d2")], "id long, partition_date string"), t)
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(1, "d1"), (2, "d1"), (4, "d2")]


def test_hive_text_table_round_trip(spark):
    t = qualified(new_database(spark, "t"), "cities")
    # Made-up city rows with edge-case text: trailing spaces, a leading full-width space and NULLs.
    df = spark.createDataFrame(
        [(1, "城市 ", None, T(2024, 1, 2, 3, 4, 5, 678901)), (2, "　北区", 3, None), (3, "a\"b,c", None, None)],
        "id long, name string, level int, updated_at timestamp_ntz")
    write_hive_text_table(df, t)
    out = write_hive_text_table(df, t)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())


def test_hive_text_file_layout(spark):
    t = qualified(new_database(spark, "t"), "layout")
    df = spark.createDataFrame([(1, "x ", None, T(2024, 1, 2, 3, 4, 5, 678901)), (2, "", 7, None)],
                               "id long, name string, level int, updated_at timestamp_ntz")
    write_hive_text_table(df, t)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {t}").where("col_name = 'Location'").first()[1]
    lines = sorted(r[0] for r in spark.read.text(location).collect())
    assert lines == ["1\u0001x \u0001\\N\u00012024-01-02 03:04:05.678901", "2\u0001\u00017\u0001\\N"]


def test_quarantine_writes_clean_and_quarantine_tables(spark):
    from ledgerstack.plans.quality import quarantine_applications

    # Made-up applications: one valid, one with every rule broken that can be, one with NULLs only.
    apps = spark.createDataFrame([
        (1, 10, "P1", 100, Decimal("500.00"), 6, 1, T(2024, 1, 1), T(2024, 1, 2)),
        (2, 99, "PX", 999, Decimal("0.00"), 0, 7, T(2024, 1, 5), T(2024, 1, 4)),
        (3, None, None, None, None, None, 2, T(2024, 1, 5), None),
    ], "id long, user_id long, product_code string, channel_id long, apply_amount decimal(12,2), "
       "apply_term int, apply_status int, apply_time timestamp_ntz, audit_time timestamp_ntz")
    products = spark.createDataFrame([("P1",)], "product_code string")
    users = spark.createDataFrame([(10,)], "user_id long")
    channels = spark.createDataFrame([(100,)], "id long")
    db = new_database(spark, "q")
    out = {r["id"]: (r["valid"], list(r["reasons"])) for r in
           quarantine_applications(spark, apps, products, users, channels, db).collect()}
    assert out[1] == (True, [])
    assert out[2] == (False, ["amount_not_positive", "audit_before_apply", "bad_status", "term_not_positive",
                              "unknown_channel", "unknown_product", "unknown_user"])
    assert out[3] == (False, ["missing_audit_time"])
    clean = spark.table(qualified(db, "loan_apply_clean"))
    assert clean.columns == apps.columns and [r["id"] for r in clean.collect()] == [1]
    quarantined = spark.table(qualified(db, "loan_apply_quarantine"))
    assert quarantined.columns == apps.columns + ["reasons"]
    assert sorted(r["id"] for r in quarantined.collect()) == [2, 3]
