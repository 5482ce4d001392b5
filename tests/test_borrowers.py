"""Borrower checks, decision features, provision and reference audit over small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerstack.plans import borrowers, decisions, provision, references

T = dt.datetime


def _loans(spark, *rows):
    return spark.createDataFrame([(i, a, u, p, Decimal(100), t) for i, a, u, p, t in rows],
                                 "id long, apply_id long, user_id long, product_code string, loan_amount decimal(12,2), "
                                 "lend_time timestamp_ntz")


def _items(spark, *rows):
    """Instalments of 10 principal and 1 interest: loan, user, due day, repaid principal and time."""
    return spark.createDataFrame(
        [(n, loan, user, due, Decimal(10), Decimal(1), Decimal(paid), Decimal(1 if paid == 10 else 0), at)
         for n, (loan, user, due, paid, at) in enumerate(rows)],
        "id long, loan_id long, user_id long, due_date date, due_principal decimal(12,2), due_interest decimal(12,2), "
        "repaid_principal decimal(12,2), repaid_interest decimal(12,2), repaid_time timestamp_ntz")


def test_only_what_precedes_a_decision_counts(spark):
    t = T(2024, 5, 10)
    apps = spark.createDataFrame(
        [(1, 7, T(2024, 5, 9), t), (2, 7, t, T(2024, 5, 10, 0, 0, 1)), (3, 7, T(2024, 1, 1), None), (4, 8, t, t)],
        "id long, user_id long, apply_time timestamp_ntz, audit_time timestamp_ntz")
    loans = _loans(spark, (1, 3, 7, "P", T(2024, 1, 2)), (2, 3, 7, "P", t))
    items = _items(
        spark,
        (1, 7, dt.date(2024, 5, 9), 0, None),  # overdue from the very moment of the first decision
        (1, 7, dt.date(2024, 5, 10), 0, None),  # not before the day of either decision
        (1, 7, dt.date(2024, 4, 9), 10, t),  # paid at the first decision: open for it, settled for the second
        (1, 7, dt.date(2024, 3, 9), 10, T(2024, 3, 9, 23)),  # paid on its due day
        (1, 7, dt.date(2024, 2, 9), 4, T(2024, 2, 9)),  # paid in part
        (2, 7, dt.date(2024, 2, 1), 0, None))  # due before its loan was lent, so known after that only
    reports = spark.createDataFrame(
        [(1, 3, T(2024, 2, 1), 5, Decimal(1), T(2024, 2, 1)), (2, 3, T(2024, 2, 1), None, Decimal(2), T(2024, 2, 2)),
         (3, 3, T(2024, 3, 1), 9, None, t), (4, 99, T(2024, 1, 1), 9, None, T(2024, 1, 1))],
        "id long, apply_id long, report_time timestamp_ntz, query_count int, total_debt decimal(12,2), "
        "created_at timestamp_ntz")
    found = {r[0]: tuple(r)[1:] for r in decisions.features_at_decision(apps, loans, items, reports).collect()}
    assert found == {1: (1, 1, Decimal(100), Decimal(33), Decimal(2), None),
                     2: (2, 2, Decimal(200), Decimal(33), None, 9),
                     4: (0, 0, Decimal(0), Decimal(0), None, None)}


def test_groups_follow_long_chains_and_common_devices(spark):
    chain = [(i, f"doc{i}", f" M{i // 2} " if i % 2 else f"m{i // 2}", f"d{(i + 1) // 2}") for i in range(40)]
    crowd = [(i, f"doc{i}", None, "common") for i in range(100, 400)]
    alone = [(900, "doc900", "", "D41D8CD98F00B204E9800998ECF8427E"), (901, "m900", "d41d8cd98f00b204e9800998ecf8427e", None),
             (902, "doc902", "doc900", "m0")]
    rows = chain + crowd + alone
    users = spark.createDataFrame([(r[0], r[1]) for r in rows], "user_id long, id_card_md5 string")
    digests = spark.createDataFrame([(r[0], *r[2:]) for r in rows] + [(999, "m1", "common")],
                                    "user_id long, mobile_md5 string, device_md5 string")
    found = {r.user_id: (r.group_id, r.group_size) for r in borrowers.borrower_groups(users, digests).collect()}
    assert found == ({i: (0, 40) for i in range(40)} | {i: (100, 300) for i in range(100, 400)}
                     | {i: (i, 1) for i in (900, 901, 902)})


def test_credit_lines_keep_both_sides(spark):
    lines = spark.createDataFrame(
        [(1, 7, Decimal(5), Decimal(10), T(2024, 1, 1)), (2, 7, Decimal(50), Decimal(10), T(2024, 1, 1)),
         (3, 8, Decimal(50), Decimal(1), T(2024, 1, 1))],
        "id long, user_id long, total_quota decimal(12,2), used_quota decimal(12,2), updated_at timestamp_ntz")
    items = _items(spark, (1, 7, dt.date(2024, 1, 1), 0, None), (2, 9, dt.date(2030, 1, 1), 4, None))
    found = sorted(tuple(r) for r in borrowers.credit_line_check(lines, items).collect())
    assert found == [(7, 2, 50, 10, 10, 40, True, False), (8, 3, 50, 1, 0, 50, False, False),
                     (9, None, None, None, 6, None, None, None)]


@pytest.mark.parametrize("recorded,scan,expected", [
    (("王 小明", "2030-01-01"), (1, "王　小 明", "2030-01-01"), (True, True, False)),
    (("A", "2030-01-01"), (1, "B", "2024-09-29"), (False, False, True)),
    (("A", None), (1, None, "2024-09-30"), (None, None, False)),
    (("A", ""), (1, "A", "长期"), (True, None, False)),
    (("A", "长期"), (1, "A", "长期"), (True, True, False)),
    (("A", "0000-00-00"), (1, "A", "0000-00-00"), (True, None, None)),
    (("A", "2024-02-30"), (1, "A", "2024-02-30"), (True, True, None)),
    (("A", "2030-01-01"), (0, "A", "2030-01-01"), (None, None, None)),
])
def test_identity_scan_rules(spark, recorded, scan, expected):
    users = spark.createDataFrame([(1, *recorded)], "user_id long, real_name string, id_expire_date string")
    scans = spark.createDataFrame([(5, 1, *scan, T(2024, 1, 2)), (6, 1, 1, "old", "2000-01-01", T(2024, 1, 1)),
                                   (7, None, 1, "A", "2030-01-01", T(2024, 1, 3))][:1 if scan[0] == 0 else 3],
                                  "id long, user_id long, ocr_status int, ocr_name string, id_expire_date string, "
                                  "created_at timestamp_ntz")
    row = borrowers.identity_scans(users, scans).first()
    assert tuple(row) == (1, 5 if scan[0] else None, *expected)


def test_employer_names_are_merged(spark):
    t = T(2024, 1, 1)
    loans = _loans(spark, *((i, i, 1 + i // 2, "P", t) for i in range(1, 7)))
    payouts = spark.createDataFrame([(i, i, 2 if i == 6 else 1) for i in range(1, 7)],
                                    "id long, apply_id long, drawal_status int")
    names = spark.createDataFrame(
        [(1, 1, "Acme（北京）", t), (2, 2, "　ACME (北 京) ", t), (3, 3, " ", t), (4, 3, "acme(北京)", T(2023, 1, 1)),
         (5, 4, None, t), (6, 6, "Acme(北京)", t), (7, 99, "Acme(北京)", t)],
        "id long, drawal_id long, company_name string, created_at timestamp_ntz")
    items = _items(spark, (1, 1, dt.date(2024, 1, 1), 4, None), (4, 3, dt.date(2030, 1, 1), 0, None))
    found = {r.employer: tuple(r)[1:] for r in borrowers.debt_by_employer(loans, payouts, names, items).collect()}
    assert found == {"ACME(北京)": (3, 2, Decimal(6), Decimal(7), 6 / 16), None: (3, 2, Decimal(10), Decimal(0), 10 / 16)}


def test_lost_loans_stay_lost():
    chances = provision.loss_chances({("current", "current"): 3, ("current", "M1"): 1, ("M1", "M4+"): 1, ("M4+", "settled"): 5}, 2)
    assert chances["M4+"] == 1 and chances["M1"] == 1 and chances["current"] == 0.25
    assert chances["M2"] == 0 and chances["settled"] == 0


def test_provision_leaves_out_loans_without_instalments(spark):
    loans = _loans(spark, (1, 1, 1, "P", T(2024, 1, 1)), (2, 2, 2, "P", T(2024, 1, 1)), (3, 3, 3, "Q", T(2024, 1, 1)),
                   (4, 4, 4, "P", T(2024, 10, 1)))
    items = _items(spark, (1, 1, dt.date(2024, 2, 1), 4, None), (4, 4, dt.date(2024, 11, 1), 0, None))
    assert [tuple(r) for r in provision.provision_by_product(loans, items).collect()] == [("P", 1, Decimal(6), 6.0, 1.0)]


def test_a_hot_code_is_counted_before_the_only_shuffle(spark):
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "code string")
    one = spark.createDataFrame([("a",)] * 50 + [("x",)] * 20 + [("A",), (None,), (None,)], "code string")
    two = spark.createDataFrame([], "code string")
    found = references.audit_references(parent, [("one", "code", one), ("two", "code", two)])
    assert [tuple(r) for r in found.collect()] == [("one", "code", 73, 2, 21, 2), ("two", "code", 0, 0, 0, 0)]
    plan = references.audit_references(parent, [("one", "code", one)])._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("Initial Plan")[-1]
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan
    assert plan.index("hashpartitioning") < plan.index("partial_max(known")
