"""Roll-rate states checked against a direct month-by-month computation on built loans."""

import calendar
import datetime as dt
from collections import Counter
from decimal import Decimal

from ledgerstack.plans.credit import month_end_balances, roll_rates, transitions_and_positions

D = dt.date
T = dt.datetime


def _month_ends(first=D(2023, 1, 31), last=D(2024, 9, 30)):
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(D(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _state(t, items):
    if all(p is not None and p <= t for _, p in items):
        return "settled"
    late = [(t - due).days for due, p in items if due < t and (p is None or p > t)]
    dpd = max(late, default=0)
    return ("current" if dpd <= 0 else "M1" if dpd <= 30 else "M2" if dpd <= 60
            else "M3" if dpd <= 90 else "M4+")


# Made-up loans: (id, lend time) and instalments (loan, due date, due, repaid, repaid time).
LOANS = [(1, T(2023, 1, 10)), (2, T(2023, 6, 30, 23, 59)), (3, T(2024, 8, 31)), (4, T(2023, 3, 1)),
         (5, T(2024, 9, 30, 12)), (6, T(2023, 12, 31))]
ITEMS = [
    (1, D(2023, 2, 10), "100", "100", T(2023, 2, 9)), (1, D(2023, 3, 10), "100", "100", T(2023, 5, 20)),
    (1, D(2023, 4, 10), "100", "40", T(2023, 4, 10)),
    (2, D(2023, 7, 31), "50", "50", T(2023, 7, 31, 23)), (2, D(2023, 8, 31), "50", "0", None),
    (3, D(2024, 9, 30), "10", "0", None),
    (5, D(2024, 10, 30), "10", "0", None),
    (6, D(2024, 1, 31), "80", "80", T(2024, 1, 31)), (6, D(2024, 2, 29), "80", "80", T(2024, 6, 1)),
]


def _frames(spark):
    loans = spark.createDataFrame([(i, t, Decimal("300.00")) for i, t in LOANS],
                                  "id long, lend_time timestamp_ntz, loan_amount decimal(12,2)")
    items = spark.createDataFrame(
        [(lid, due, Decimal(d), Decimal("0"), Decimal(r), Decimal("0"), rt) for lid, due, d, r, rt in ITEMS],
        "loan_id long, due_date date, due_principal decimal(12,2), due_interest decimal(12,2), "
        "repaid_principal decimal(12,2), repaid_interest decimal(12,2), repaid_time timestamp_ntz")
    return loans, items


def test_roll_rates_match_direct_computation(spark):
    loans, items = _frames(spark)
    ends = _month_ends()
    per_loan = {}
    for lid, due, d, r, rt in ITEMS:
        paid = rt.date() if (rt is not None and Decimal(r) >= Decimal(d)) else None
        per_loan.setdefault(lid, []).append((due, paid))
    want = Counter()
    for lid, lend in LOANS:
        for a, b in zip(ends, ends[1:]):
            if lend.date() <= a:
                items_ = per_loan.get(lid, [])
                want[(a.strftime("%Y-%m"), _state(a, items_), _state(b, items_))] += 1
    got = Counter({(r["from_month"], r["from_state"], r["to_state"]): r["n_loans"]
                   for r in roll_rates(loans, items).collect()})
    assert got == want
    # The forecast learns from the same moves; loans lent in the last month add none.
    moves = transitions_and_positions(loans, items).where("to_state IS NOT NULL").collect()
    assert Counter({(r["from_month"], r["from_state"], r["to_state"]): r["n_loans"] for r in moves}) == want


def test_month_end_balances_match_direct_computation(spark):
    loans, items = _frames(spark)
    for r in month_end_balances(loans, items).collect():
        t = r["month_end"]
        bal = {}
        for lid, lend in LOANS:
            if lend.date() <= t:
                paid = sum(Decimal(rp) for l2, _, _, rp, rt in ITEMS if l2 == lid and rt is not None and rt.date() <= t)
                bal[lid] = Decimal("300.00") - paid
        assert r["balance"] == sum(bal.values())
        assert r["n_active"] == sum(1 for v in bal.values() if v > 0)
