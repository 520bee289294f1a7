"""Plan shape: no Python on the executors, pruned scans, and no single-task window over a big table."""

import pytest

from tableflow.plans import  players, tickets
from tableflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segmented_timeline_has_no_single_partition_exchange(spark, small_dir):
    raw = read_table(spark, small_dir, "ticket_changes").where("objectid is not null and restime is not null")
    plan = _plan(tickets.timeline_rows(raw, rows_per_segment=200))
    assert "SinglePartition" not in plan
    # The log itself is shuffled by (ticket, segment); the instant aggregate reuses that partitioning.
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert any("objectid" in line and "_seg" in line for line in exchanges)
    assert not any("restime" in line for line in exchanges)


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(tickets.top_busiest_tickets(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scan and all("exported_at" not in line.split("ReadSchema")[1] for line in scan)


def test_segmented_timeline_shuffles_the_log_once(spark, small_dir):
    """Both branches of the carry-in join read one shuffle of the log: the second is a reuse."""
    raw = read_table(spark, small_dir, "ticket_changes").where("objectid is not null and restime is not null")
    rows = tickets.timeline_rows(raw.select("objectid", "restime", "fieldname", "fieldvalue"), rows_per_segment=200)
    rows.collect()
    final = _plan(rows).split("== Initial Plan")[0]
    assert "ReusedExchange" in final
    big = [line for line in final.split("\n")
           if "Exchange hashpartitioning(objectid" in line and "ReusedExchange" not in line]
    assert len(big) == 1


def test_stored_log_is_shuffled_once_and_summarised_for_cut_tickets_only(spark, tmp_path):
    """A table read back has nullable keys; its timeline still needs one shuffle, and one ticket of 50 is cut and summarised."""
    rows = [(1, t, "status", str(t % 7)) for t in range(300)] + [(k, t, "gname2", "g") for k in range(2, 51) for t in range(4)]
    path = f"{tmp_path}/log"
    spark.createDataFrame(rows, "objectid long, restime long, fieldname string, fieldvalue string").write.parquet(path)
    timeline = tickets.timeline_rows(spark.read.parquet(path), rows_per_segment=100)
    whole = tickets.timeline_rows(spark.read.parquet(path), cut_points=[])
    assert sorted(timeline.collect(), key=str) == sorted(whole.collect(), key=str)
    final = _plan(timeline).split("== Initial Plan")[0].split("\n")
    assert len([line for line in final if "Exchange hashpartitioning(objectid" in line and "ReusedExchange" not in line]) == 1
    reused = next(i for i, line in enumerate(final) if "ReusedExchange" in line)
    above = [line for line in final[:reused] if "Filter" in line or "Aggregate" in line]
    assert "Filter" in above[-1] and "_seg" in above[-1]


def test_quality_report_compares_rows_in_bounded_partitions(spark, small_dir):
    """No task gathers the distinct rows of its whole input file, and no row is held once for each count."""
    plan = _plan(tickets.ticket_log_quality_report(spark, small_dir))
    assert "Expand" not in plan
    assert "Aggregate" not in plan.split("Exchange hashpartitioning(objectid")[-1]
