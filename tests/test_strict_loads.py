"""Loads refuse conflicting keys, and text is read strictly. All rows are made up for the tests."""

from datetime import date
from decimal import Decimal

import pytest

from tableflow.functions.numbers import decimal_text_to_int, is_integer_text, kelvin_to_celsius
from tableflow.plans import loans
from tableflow.sources.sinks import LoadRefused
from tableflow.sources.tables import SCHEMAS


def _schedule(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["loan_schedule"]).write.parquet(f"{folder}/loan_schedule.parquet")
    return str(folder)


def _row(number, payment, balance, loan=1):
    return loan, "General", number, date(2024, 1, 1), Decimal(payment), Decimal(payment), Decimal(0), Decimal(balance)


def test_schedule_load_keeps_repeats_once_and_refuses_conflicts(spark, tmp_path):
    same = _schedule(spark, tmp_path / "same", [_row(1, 10, 90), _row(1, 10, 90)])
    assert loans.loan_schedule_stage(spark, same).count() == 1
    with pytest.raises(LoadRefused):
        loans.loan_schedule_stage(spark, _schedule(spark, tmp_path / "other", [_row(1, 10, 90), _row(1, 10, 80)]))


@pytest.mark.parametrize("rate, months", [(0.05, 360), (0.9, 24), (0.02, 120), (0.01, 1200)])
def test_effective_rate_of_schedules_paid_at_the_end(spark, tmp_path, rate, months):
    final = round(1000 * (1 + rate) ** months, 2)
    rows = [(1, "General", n, date(2024, 1, 1), Decimal(str(final if n == months else 0)), Decimal(0), Decimal(0), Decimal(1000))
            for n in range(1, months + 1)]
    got = loans.loan_effective_rate(spark, _schedule(spark, tmp_path, rows)).first()
    assert got.monthly_rate == pytest.approx(rate, abs=1e-6)


def test_numbers_are_cut_and_never_rounded_up(spark):
    texts = ["1.9999999999999999999999", "-1.7", ".5", "-.5", "12\n", " 1", "1e2", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(decimal_text_to_int("t")).collect()] == [1, -1, 0, 0, None, None, 100, 5]
    assert not df.where("t = '12\n'").select(is_integer_text("t")).first()[0]
    kelvin = spark.createDataFrame([("293.16499999999996",)], "t string")
    assert float(kelvin.select(kelvin_to_celsius("t")).first()[0]) == 20.01
