"""Repaired schedules against a plain loop over each series."""

import random
from datetime import date

from tableflow.plans import loans

AMOUNTS = ["payment_amount", "principal_payment", "interest_payment", "balance"]


def moved(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    for last in (day.day, 30, 29, 28):
        try:
            return date(year, month + 1, min(last, day.day))
        except ValueError:
            pass


def minus(a, b):
    return None if a is None or b is None else a - b


def repaired(series):
    """``series``: number -> dict of the cells as read."""
    out = {n: dict(r) for n, r in series.items()}
    for n, r in series.items():
        if r["principal_payment"] is None:
            by_balance = minus(series.get(n - 1, {}).get("balance"), r["balance"])
            out[n]["principal_payment"] = by_balance if by_balance is not None else minus(r["payment_amount"], r["interest_payment"])
    for n in sorted(out):
        if out[n]["balance"] is None:
            out[n]["balance"] = minus(out.get(n - 1, {}).get("balance"), out[n]["principal_payment"])
    for n in sorted(out, reverse=True):
        after = out.get(n + 1, {})
        if out[n]["balance"] is None and after.get("balance") is not None and after["principal_payment"] is not None:
            out[n]["balance"] = after["balance"] + after["principal_payment"]
    dated = [n for n in sorted(series) if series[n]["month"]]
    for n, r in out.items():
        if r["interest_payment"] is None:
            r["interest_payment"] = minus(r["payment_amount"], r["principal_payment"])
        if r["payment_amount"] is None and None not in (r["principal_payment"], r["interest_payment"]):
            r["payment_amount"] = r["principal_payment"] + r["interest_payment"]
        if r["month"] is None and dated:
            near = min(dated, key=lambda d: (abs(d - n), d))
            r["month"] = moved(series[near]["month"], n - near)
        r["filled"] = sorted(c for c in ["month", *AMOUNTS] if series[n][c] is None and r[c] is not None)
    return out


def test_repaired_schedules_match_a_plain_loop(spark):
    rng, rows, series = random.Random(4), [], {}
    for loan in range(60):
        balance, plan = 100_000, {}
        for number in range(1, rng.randint(2, 40)):
            principal, interest = rng.randint(100, 900), rng.randint(10, 90)
            balance -= principal
            cells = dict(zip(["month", *AMOUNTS], [moved(date(2024, 1, 31), number), principal + interest, principal, interest, balance]))
            if rng.random() < 0.93:  # some numbers are missing altogether
                plan[number] = {c: None if rng.random() < loan / 70 else v for c, v in cells.items()}
        series[loan] = plan
        rows += [(loan, "General", n, *r.values()) for n, r in plan.items()]
    table = spark.createDataFrame(rows, "loan_id long, scenario string, number int, month date, " + ", ".join(f"{c} long" for c in AMOUNTS))
    got = {(r.loan_id, r.number): r.asDict() for r in loans.repair_schedules(table).collect()}
    expected = {(loan, n): r for loan, plan in series.items() for n, r in repaired(plan).items()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert {c: got[key][c] for c in row} == row, key
