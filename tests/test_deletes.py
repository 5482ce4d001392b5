"""Delete marks over small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerstack.jobs.deletes import create_marked_copy, mark_vanished
from ledgerstack.session import new_database, qualified


def _marks(table):
    return {r.id: r.deleted_on for r in table.collect()}


def test_only_changed_ranges_are_written_and_reruns_write_nothing(spark):
    name = qualified(new_database(spark, "marks"), "ods_t")
    rows = spark.range(40).withColumn("note", F.lit("x"))
    start = create_marked_copy(rows, name, "id", range_width=10)
    before = set(start.inputFiles())

    first = mark_vanished(rows.where("id != 5"), name, "id", "2024-09-23")
    assert _marks(first) == {i: dt.date(2024, 9, 23) if i == 5 else None for i in range(40)}
    after = set(first.inputFiles())
    assert len(before - after) == 1 and "key_range=0" in (before - after).pop()

    again = mark_vanished(rows.where("id != 5"), name, "id", "2024-09-24")
    assert set(again.inputFiles()) == after

    back = mark_vanished(rows.where("id NOT IN (15, 16)"), name, "id", "2024-09-25")
    assert _marks(back) == {i: dt.date(2024, 9, 25) if i in (15, 16) else None for i in range(40)}
    assert back.where("note = 'x'").count() == 40


def test_repeated_and_missing_keys(spark):
    name = qualified(new_database(spark, "marks"), "ods_t")
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, note string")
    create_marked_copy(rows, name, "id")
    source = spark.createDataFrame([(2,), (2,), (None,), (3,)], "id long")
    day = dt.date(2024, 9, 23)
    found = mark_vanished(source, name, "id", day)
    assert {r.note: r.deleted_on for r in found.collect()} == {"a": day, "b": day, "c": None, "d": None}
    assert found.count() == 4
