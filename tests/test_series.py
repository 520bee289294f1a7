"""Repayment by month, the resolution curve and hourly series against plain loops. All rows are made up."""

import random
from datetime import datetime, timezone
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest

from tableflow.plans import loans, tickets

TERMS = ("term_id long, loan_id long, scenario int, periods int, payment decimal(18,2), principal decimal(18,2), "
         "interest decimal(18,2), opening decimal(18,2), rate decimal(9,4)")
CENT = Decimal("0.01")


def plain_amortization(term):
    term_id, loan_id, scenario, periods, payment, _, _, debt, rate = term
    if None in (periods, payment, debt, rate) or periods < 1 or payment <= 0 or debt <= 0 or rate < 0:
        return []
    rows, total = [], Decimal(0)
    for number in range(1, periods + 1):
        due = Fraction(debt) * Fraction(rate) / 12 * 100
        interest = min(Decimal(round(due)) * CENT, payment)  # round() takes halves of fractions to even
        principal = min(payment - interest, debt)
        debt, total = debt - principal, total + interest
        rows.append((term_id, loan_id, scenario, number, interest + principal, principal, interest, debt, total))
        if not debt:
            break
    return rows


def test_amortization_matches_a_loop_over_months(spark):
    rng = random.Random(5)

    def money(low, high):
        return Decimal(rng.randint(low, high)) * CENT

    terms = [(i, i // 2, i % 2, rng.randint(1, 60), money(500, 90_000), None, None, money(1, 2_000_000), Decimal(rng.randint(0, 3000)) / 10_000)
             for i in range(40)]
    big = Decimal("9999999999999999.99")
    terms += [(100, 1, 1, 3, Decimal(1), None, None, Decimal("100.60"), Decimal("0.6")),  # 5.03 due, more than is paid
              (101, 1, 1, 5, Decimal(10), None, None, Decimal("0.30"), Decimal("0.2")),  # half a cent due
              (102, 1, 1, 5, Decimal(10), None, None, Decimal("0.90"), Decimal("0.2")),  # one and a half
              (103, 1, 1, 2, big, None, None, big, Decimal("99999.9999")),
              (104, 1, 1, 0, Decimal(1), None, None, Decimal(1), Decimal(0)), (105, 1, 1, 2, None, None, None, Decimal(1), Decimal(0)),
              (106, 1, 1, None, Decimal(1), None, None, Decimal(1), Decimal(0)), (107, 1, 1, 2, Decimal(1), None, None, Decimal(1), Decimal(-1))]
    terms = [tuple(v.quantize(Decimal("0.0001"), ROUND_HALF_EVEN) if isinstance(v, Decimal) and n == 8 else v for n, v in enumerate(t)) for t in terms]
    got = loans.amortization(spark.createDataFrame(terms, TERMS))
    assert sorted(tuple(r) for r in got.collect()) == [r for t in terms for r in plain_amortization(t)]


def test_resolution_curve_matches_counting(spark):
    rng = random.Random(6)
    log, ends = [], []
    for ticket in range(60):
        start, length, closed = rng.randint(0, 50_000), rng.randint(0, 40_000), rng.random() < 0.6
        log += [(ticket, start, "gname2", "L1"), (ticket, start + length, "STATUS", rng.choice(["Closed", "Resolved"]) if closed else "closed"),
                (ticket, start + length + 10, "status", "Work"), (ticket, start - 99, "Comment", "Closed")]
        ends.append((start, start + length if closed else None))
    last = max(t for _, t, f, _ in log if f != "Comment")
    spans = [((last if end is None else end) - start, end is not None) for start, end in ends]
    want, share = [], 1.0
    for hours in sorted({s // 3600 for s, done in spans if done}):
        at_risk, resolved = sum(s // 3600 >= hours for s, _ in spans), sum(done and s // 3600 == hours for s, done in spans)
        share *= 1 - resolved / at_risk
        want.append((hours, at_risk, resolved, pytest.approx(share, abs=1e-12)))
    curve = tickets.resolution_curve(spark.createDataFrame(log, "objectid long, restime long, fieldname string, fieldvalue string"))
    assert sorted(tuple(r) for r in curve.collect()) == want


def test_resolution_curve_ends_at_zero_when_all_are_resolved(spark):
    log = [(k, t, "status", s) for k in (1, 2) for t, s in ((0, "New"), (3600 * k, "Closed"))]
    curve = tickets.resolution_curve(spark.createDataFrame(log, "objectid long, restime long, fieldname string, fieldvalue string"))
    assert sorted(tuple(r) for r in curve.collect()) == [(1, 2, 1, 0.5), (2, 1, 1, 0.0)]
