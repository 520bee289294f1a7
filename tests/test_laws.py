"""Laws the jobs promise that no single SQL statement states: tolerances, sums, idempotence, model quality."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from tableflow.plans import borrowers, catalog, loans, players, tickets
from tableflow.sources.tables import read_table


def _rank_ok(sorted_vals, value, q):
    n = len(sorted_vals)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_duration_quantiles_within_rank_tolerance(spark, small_dir):
    got = tickets.ticket_duration_quantiles_approx(spark, small_dir).collect()
    rows = tickets.timeline_view(tickets._timeline_for(spark, small_dir), rounded=False)
    pops = {}
    for r in rows.where("status is not null and hours is not null").collect():
        pops.setdefault(r.status, []).append(r.hours)
    assert {r.status for r in got} == set(pops)
    for r in got:
        vals = sorted(pops[r.status])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.status, q, v)


def test_income_quantiles_within_rank_tolerance(spark, small_dir):
    clean = borrowers.clean_borrowers(read_table(spark, small_dir, "borrowers"))
    pops = {}
    for r in clean.where("total_income is not null").collect():
        pops.setdefault(r.income_type, []).append(r.total_income)
    for r in borrowers.borrower_income_quantiles_approx(spark, small_dir).collect():
        vals = sorted(pops[r.income_type])
        assert r.n == len(vals) and _rank_ok(vals, r.median, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_distinct_daily_within_five_percent(spark, small_dir):
    exact = (read_table(spark, small_dir, "ticket_changes").where("objectid is not null and restime is not null")
             .groupBy(F.date_from_unix_date(F.floor(F.col("restime") / 86400).cast("int")).alias("day"))
             .agg(F.countDistinct("objectid").alias("n")))
    got = tickets.ticket_distinct_daily_approx(spark, small_dir).join(exact, "day").collect()
    assert got and all(abs(r.tickets_approx - r.n) <= 0.05 * r.n for r in got)


def test_status_hours_add_up_to_lifetime(spark, small_dir):
    rows = tickets._timeline_for(spark, small_dir)
    per = rows.groupBy("ticket").agg(F.sum(F.coalesce("hours_open", F.lit(0.0))).alias("h"),
                                     ((F.max("t") - F.min("t")) / 3600).alias("life"))
    assert per.where(F.abs(F.col("h") - F.col("life")) > 1e-6).count() == 0


def test_players_clean_is_idempotent(spark, small_dir):
    once = players.clean_players(read_table(spark, small_dir, "players"))
    twice = players.clean_players(once.drop("age_group"))
    assert once.count() == once.distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_catalog_merge_is_batch_independent(spark, small_dir):
    rows = catalog.accepted_incoming(read_table(spark, small_dir, "catalog_incoming"))
    whole = catalog.merge_into(None, rows)
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    stepwise = catalog.merge_into(catalog.merge_into(None, second), first)
    assert whole.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(whole).count() == 0
    assert catalog.merge_into(whole, rows).exceptAll(whole).count() == 0


def test_effective_rate_matches_brute_force(spark, small_dir):
    got = loans.loan_effective_rate(spark, small_dir).collect()
    assert got
    sched = loans.schedule_rows(spark, small_dir).toPandas()
    for r in got[:10]:
        s = sched[(sched.loan_id == r.loan_id) & (sched.sheet == r.scenario)].sort_values("number")
        pays = s.payment_amount.astype(float).to_numpy()
        k = s.number.to_numpy()
        opening = float(r.opening)
        grid = np.linspace(0, 1, 200001)
        npv = (pays[None, :] / (1 + grid[:, None]) ** k[None, :]).sum(axis=1)
        if r.monthly_rate is None:
            assert not (npv.max() >= opening >= npv.min())
        else:
            best = grid[np.argmin(np.abs(npv - opening))]
            assert abs(best - r.monthly_rate) < 1e-5
            assert abs(r.annual_rate - 12 * r.monthly_rate) < 1e-12


def test_default_model_quality(spark, small_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = borrowers.borrower_default_model(spark, small_dir)
    assert scored.where("default_score is null or default_score < 0 or default_score > 1").count() == 0
    labelled = scored.where(F.col("debt").isin("0", "1")).withColumn("label", F.col("debt").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="default_score", labelCol="label").evaluate(labelled)
    assert auc >= 0.6
    per_row = scored.groupBy(*[c for c in scored.columns if c != "default_score"]).agg(
        F.countDistinct("default_score").alias("n"))
    assert per_row.where("n > 1").count() == 0


def test_loan_schedule_stage_refuses_repeated_keys(spark, small_dir, tmp_path):
    from tableflow.sources.sinks import LoadRefused, load_keyed

    df = loans.schedule_rows(spark, small_dir).withColumnRenamed("sheet", "scenario")
    dup = df.unionByName(df.limit(1).withColumn("balance", F.lit(None).cast("decimal(18,2)")))
    target = os.path.join(str(tmp_path), "schedule")
    try:
        load_keyed(dup, target, ["loan_id", "scenario", "number"])
        raise AssertionError("load should be refused")
    except LoadRefused:
        assert not os.path.exists(target)


def test_effective_rate_edge_schedules(spark, tmp_path):
    """Made-up schedules: all-zero payments (no rate), payments summing exactly to the debt (rate 0),
    and a gap in the numbering (not a complete schedule)."""
    from datetime import date
    from decimal import Decimal as D

    from tableflow.sources.tables import SCHEMAS

    rows = []
    for n in range(1, 4):
        rows.append((1, "General", n, date(2024, n, 1), D("0.00"), D("0.00"), D("0.00"), D("300.00")))
        rows.append((2, "General", n, date(2024, n, 1), D("100.00"), D("100.00"), D("0.00"), D(300 - 100 * n)))
    rows.append((3, "General", 1, date(2024, 1, 1), D("10.00"), D("10.00"), D("0.00"), D("90.00")))
    rows.append((3, "General", 3, date(2024, 3, 1), D("10.00"), D("10.00"), D("0.00"), D("70.00")))
    spark.createDataFrame(rows, SCHEMAS["loan_schedule"]).write.parquet(str(tmp_path / "loan_schedule.parquet"))
    got = {r.loan_id: r.monthly_rate for r in loans.loan_effective_rate(spark, str(tmp_path)).collect()}
    assert got[1] is None and abs(got[2]) < 1e-12 and 3 not in got
