"""Service-ticket change log: staging, the state timeline and the reports built on it.

The raw log is entity-attribute-value: one row per (ticket, time, field, value). The timeline turns
it into one row per ticket and change instant with the state carried forward, and everything else
(time in status, transitions, hand-offs, backlog, SLA) is an aggregate over timeline rows.

Scale notes. One ticket may hold a large share of the log, so nothing here partitions by ticket alone
for order-dependent work: the carried state, next instant and neighbours come from
:func:`tableflow.operators.ordered.ordered_scan`, which splits hot tickets into time segments. Every
per-ticket aggregate is a partial-then-final hash aggregate, which tolerates hot keys.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.functions.text import matches_ci
from tableflow.functions.times import epoch_to_timestamp, epoch_to_utc_date, epoch_to_utc_text, utc_date
from tableflow.operators.ordered import (
    bucket_by_cut_points,
    in_ranges,
    large_keys,
    ordered_scan,
    segment_large_keys,
    segment_plan,
    shuffle_partitions,
)
from tableflow.operators.profile import column_sketches, merge_sketches, sketch_values
from tableflow.operators.reshape import align_changes
from tableflow.sources.sinks import write_table
from tableflow.sources.tables import read_table, run_dir
from tableflow.sources.targets import Target, load

log = logging.getLogger(__name__)

# Field names (compared ignoring case, untrimmed) that carry the ticket status and the assignment group.
STATUS_FIELD = "status"
GROUP_FIELD = "gname2"
# Statuses after which a further status change counts as a reopening.
DONE_STATUSES = ("Resolved", "Closed")


# --------------------------------------------------------------------------------------- staging

def stage_changes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into staged changes and quarantined rows.

    Staged: rows with a ticket and a change time, one per distinct (objectid, restime, fieldname,
    fieldvalue) with nulls equal, keeping the earliest export time and the number of copies.
    Quarantine: rows lacking objectid or restime, as read.
    """
    has_keys = F.col("objectid").isNotNull() & F.col("restime").isNotNull()
    staged = (raw.where(has_keys)
                 .groupBy("objectid", "restime", "fieldname", "fieldvalue")
                 .agg(F.min("exported_at").alias("first_exported_at"),
                      F.count(F.lit(1)).alias("copies")))
    quarantine = raw.where(~has_keys)
    return staged, quarantine


@dataclass
class StageResult:
    staged: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def stage_change_log(spark: SparkSession, data_dir: str, target_dir: str) -> StageResult:
    """Job: read the change log with its declared schema, write the staged table and the quarantine,
    and report how many rows were read, staged, quarantined and repeated."""
    raw = read_table(spark, data_dir, "ticket_changes")
    staged, quarantine = stage_changes(raw)
    staged = write_table(staged, f"{target_dir}/ticket_changes_staged")
    quarantine = write_table(quarantine, f"{target_dir}/ticket_changes_quarantine")
    row = staged.agg(F.count(F.lit(1)).alias("staged"),
                     F.coalesce(F.sum("copies"), F.lit(0)).alias("kept")).first()
    quarantined = quarantine.count()
    counts = {"read": int(row["kept"]) + quarantined, "staged": int(row["staged"]),
              "quarantined": quarantined, "repeated": int(row["kept"]) - int(row["staged"])}
    log.info("ticket change log staged: %s", counts)
    return StageResult(staged, quarantine, counts)


def staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged changes as a lazy plan (no table written), for reports that only read the log."""
    return stage_changes(read_table(spark, data_dir, "ticket_changes"))[0]


# -------------------------------------------------------------------------------------- timeline

def timeline_instants(changes: DataFrame, status_field: str = STATUS_FIELD,
                      group_field: str = GROUP_FIELD, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (ticket, instant, status value, group value) of status or group changes.

    ``changes`` holds (objectid, restime, fieldname, fieldvalue) rows with both keys present;
    repeats are harmless because values are gathered as sets. An instant with several values of a
    field yields one row per combination; a field without a row at that instant contributes null.
    One aggregate per (ticket, instant) replaces a spine and two self-joins; the value sets are
    per second of one ticket, hence small. ``by`` adds grouping columns that are functions of the
    instant (the time segment), so the aggregate can reuse an existing partitioning.
    """
    wide = align_changes(changes, "objectid", "restime", "fieldname", "fieldvalue",
                         {"s": status_field, "g": group_field}, by=by)
    return wide.select(F.col("objectid").alias("ticket"), *by, F.col("restime").alias("t"),
                       F.col("has_g").alias("has_group"), "s", "g")


def timeline_rows(changes: DataFrame, *, rows_per_segment: int | None = None,
                  cut_points: list[float] | None = None) -> DataFrame:
    """The timeline with everything reports need, in one segmented scan.

    ``changes`` holds change rows with non-null objectid and restime (staged or raw). Rows are
    ordered within a ticket by (time, status value, group value), nulls first. Columns:
    ticket, t (epoch seconds), s and g (raw values), has_group, status and group_name (carried),
    assigned, next_t, hours_open (to the next row, null on the last), prev_status and prev_group
    (carried values of the previous row), is_first, is_last.

    Plan: the change rows are hash-partitioned once by (ticket, time segment). The per-instant
    aggregate, the window inside each segment and the per-segment summary all reuse that
    partitioning, so the log is shuffled once; only the small segment summary moves again. It is made from the
    tickets that were cut into segments, and no other ticket is aggregated for it.
    """
    # All filters that Spark would put below the shuffle; one on a single branch of the plan would need a shuffle of its own.
    rows = changes.where(F.col("objectid").isNotNull() & (
        matches_ci("fieldname", [STATUS_FIELD]) | matches_ci("fieldname", [GROUP_FIELD])))
    spark = changes.sparkSession
    n_rows, large = 0, None
    if cut_points is None:
        n_rows, large, cut_points = large_keys(rows.select("objectid", "restime"), ["objectid"], "restime", rows_per_segment)
    fills = {"status": "s", "_gfill": "g"}
    fills_before = {"prev_status": "s", "_gprev": "g"}
    common = dict(fills=fills, fills_before=fills_before, nexts={"next_t": "t"},
                  firsts={"_first_has_group": "has_group"}, is_first="is_first", is_last="is_last")
    if cut_points:
        seg = (bucket_by_cut_points(rows, "restime", cut_points, "_seg") if large is None else
               segment_large_keys(rows, ["objectid"], large, "restime", cut_points, "_seg"))
        dealt = seg.repartition(shuffle_partitions(spark, n_rows), "objectid", "_seg")
        cut = None if large is None else timeline_instants(in_ranges(dealt, "_seg"), by=("_seg",))
        scan = ordered_scan(timeline_instants(dealt, by=("_seg",)), ["t", "s", "g"], ["ticket"], segments=F.col("_seg"),
                            large_keys_only=large is not None, large_rows=cut, non_null_keys=True, **common)
    else:
        inst = timeline_instants(rows.repartition(shuffle_partitions(spark, n_rows), "objectid"))
        scan = ordered_scan(inst, ["t", "s", "g"], ["ticket"], cut_points=[], **common)
    seed = F.when(~F.col("_first_has_group"), F.lit(""))
    return scan.select(
        "ticket", "t", "s", "g", "has_group", "status",
        F.coalesce(F.col("_gfill"), seed).alias("group_name"),
        F.when(F.col("has_group"), F.lit(1)).cast("int").alias("assigned"),
        "next_t",
        ((F.col("next_t") - F.col("t")) / F.lit(3600.0)).alias("hours_open"),
        "prev_status",
        F.when(F.col("is_first"), F.lit(None).cast("string"))
         .otherwise(F.coalesce(F.col("_gprev"), seed)).alias("prev_group"),
        "is_first", "is_last",
    )


def timeline_view(rows: DataFrame, rounded: bool = True) -> DataFrame:
    """Public timeline columns: rounded hours with 0 on the last row, or raw hours with null there."""
    hours = (F.round(F.coalesce(F.col("hours_open"), F.lit(0.0)), 4) if rounded
             else F.col("hours_open"))
    return rows.select(
        F.col("ticket").cast("long").alias("ticket"),
        epoch_to_utc_text("t").alias("status_time"),
        hours.cast("double").alias("hours"),
        "status", "group_name", "assigned",
    )


def _timeline_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline rows straight from the raw log: the per-instant value sets already drop repeats,
    so reports skip the separate distinct that the staging job writes out."""
    raw = read_table(spark, data_dir, "ticket_changes").where(
        F.col("objectid").isNotNull() & F.col("restime").isNotNull())
    return timeline_rows(raw.select("objectid", "restime", "fieldname", "fieldvalue"))


def ticket_timeline(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Job: stage the change log, build the timeline and replace the timeline table with it."""
    stage = stage_change_log(spark, data_dir, run_dir(spark, "ticket_timeline"))
    return load(timeline_view(timeline_rows(stage.staged), rounded=True), "ticket_timeline", target)


def ticket_timeline_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline with unrounded hours and a null duration on each ticket's last row."""
    return timeline_view(_timeline_for(spark, data_dir), rounded=False)


def ticket_log_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the staged, typed, duplicate-free change table (quarantine and counts written alongside)."""
    stage = stage_change_log(spark, data_dir, run_dir(spark, "ticket_log_stage"))
    return stage.staged


# ---------------------------------------------------------------------------- timeline reports

def _last_row_state() -> list[Column]:
    """The instant and carried state of a ticket's last timeline row (time, status, group order)."""
    order = F.struct("t", "s", "g")
    return [F.max_by(F.struct("t", "status", "group_name"), order).alias("_last")]


def ticket_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status and group of every ticket after its latest change, with its number of rows."""
    rows = _timeline_for(spark, data_dir)
    return current_state(rows)


def current_state(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("ticket")
            .agg(*_last_row_state(), F.count(F.lit(1)).alias("changes"))
            .select("ticket", epoch_to_timestamp("_last.t").alias("last_change"),
                    F.col("_last.status").alias("status"), F.col("_last.group_name").alias("group_name"),
                    "changes"))


def state_as_of(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Each ticket's state on its last timeline row at or before ``as_of``."""
    cutoff = int(as_of.replace(tzinfo=as_of.tzinfo or timezone.utc).timestamp())
    return (rows.where(F.col("t") <= cutoff).groupBy("ticket").agg(*_last_row_state())
            .select("ticket", epoch_to_timestamp("_last.t").alias("since"),
                    F.col("_last.status").alias("status"), F.col("_last.group_name").alias("group_name")))


def ticket_state_as_of(spark: SparkSession, data_dir: str,
                       as_of: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Point-in-time status and group of every ticket that existed at ``as_of``."""
    return state_as_of(_timeline_for(spark, data_dir), as_of)


def ticket_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last change of each ticket, lifetime in hours and whether it ended Closed."""
    rows = _timeline_for(spark, data_dir)
    agg = rows.groupBy("ticket").agg(F.min("t").alias("t0"), *_last_row_state())
    return agg.select(
        "ticket",
        epoch_to_timestamp("t0").alias("first_change"),
        epoch_to_timestamp("_last.t").alias("last_change"),
        ((F.col("_last.t") - F.col("t0")) / F.lit(3600.0)).alias("lifetime_hours"),
        F.col("_last.status").alias("final_status"),
        F.coalesce(F.col("_last.status") == F.lit("Closed"), F.lit(False)).alias("closed"),
    )


def status_hours(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("status").isNotNull())
            .groupBy("ticket", "status")
            .agg(F.sum(F.coalesce(F.col("hours_open"), F.lit(0.0))).alias("hours"),
                 F.count(F.lit(1)).alias("intervals")))


def ticket_status_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours each ticket spent in each status (exact text) and the number of intervals."""
    return status_hours(_timeline_for(spark, data_dir))


def ticket_sla_breaches(spark: SparkSession, data_dir: str, status: str = "New",
                        limit_hours: float = 24.0) -> DataFrame:
    """Tickets whose total time in ``status`` exceeds ``limit_hours``, with the excess."""
    hours = status_hours(_timeline_for(spark, data_dir))
    return (hours.where((F.col("status") == status) & (F.col("hours") > F.lit(limit_hours)))
            .select("ticket", F.col("hours").alias("hours_in_status"),
                    (F.col("hours") - F.lit(limit_hours)).alias("excess_hours")))


def group_assignment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carried group ('' included): hours held, distinct tickets, and assignment rows."""
    rows = _timeline_for(spark, data_dir).where(F.col("group_name").isNotNull())
    return (rows.groupBy("group_name")
            .agg(F.sum(F.coalesce(F.col("hours_open"), F.lit(0.0))).alias("hours"),
                 F.countDistinct("ticket").alias("tickets"),
                 F.count(F.when(F.col("assigned") == 1, F.lit(1))).alias("assignments")))


def _pair_counts(rows: DataFrame, prev: str, cur: str, names: tuple[str, str, str],
                 exclude_empty: bool) -> DataFrame:
    cond = F.col(prev).isNotNull() & F.col(cur).isNotNull() & (F.col(prev) != F.col(cur))
    if exclude_empty:
        cond = cond & (F.col(prev) != "") & (F.col(cur) != "")
    a, b, n = names
    return (rows.where(cond).groupBy(F.col(prev).alias(a), F.col(cur).alias(b))
            .agg(F.count(F.lit(1)).alias(n), F.countDistinct("ticket").alias("tickets")))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often consecutive timeline rows move from one carried status to another."""
    return _pair_counts(_timeline_for(spark, data_dir), "prev_status", "status",
                        ("from_status", "to_status", "transitions"), exclude_empty=False)


def group_handoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often consecutive timeline rows hand a ticket from one (non-empty) group to another."""
    return _pair_counts(_timeline_for(spark, data_dir), "prev_group", "group_name",
                        ("from_group", "to_group", "handoffs"), exclude_empty=True)


def ticket_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assigned ticket: assignment rows, distinct groups held and group-to-group hand-offs."""
    rows = _timeline_for(spark, data_dir)

    def real(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    handoff = real("prev_group") & real("group_name") & (F.col("prev_group") != F.col("group_name"))
    return (rows.groupBy("ticket")
            .agg(F.count(F.when(F.col("assigned") == 1, F.lit(1))).alias("assignments"),
                 F.countDistinct(F.when(real("group_name"), F.col("group_name"))).alias("groups"),
                 F.count(F.when(handoff, F.lit(1))).alias("handoffs"))
            .where(F.col("assignments") > 0))


def ticket_reopens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets moved from Resolved or Closed to another status, with the count and first instant."""
    rows = _timeline_for(spark, data_dir)
    reopen = (F.col("prev_status").isin(*DONE_STATUSES) & F.col("status").isNotNull()
              & ~F.col("status").isin(*DONE_STATUSES))
    return (rows.where(reopen).groupBy("ticket")
            .agg(F.count(F.lit(1)).alias("reopens"), F.min("t").alias("_t"))
            .select("ticket", "reopens", epoch_to_timestamp("_t").alias("first_reopen")))


def _last_change_day(spark: SparkSession, data_dir: str):
    """UTC day of the latest status or group change, from a pruned scan (None for an empty log)."""
    last_t = (read_table(spark, data_dir, "ticket_changes")
              .where(F.col("objectid").isNotNull() & matches_ci("fieldname", [STATUS_FIELD, GROUP_FIELD]))
              .agg(F.max("restime")).first()[0])
    return None if last_t is None else epoch_to_utc_date(F.lit(last_t))


def end_of_day_counts(rows: DataFrame, value: Column, name: str, last_day: Column) -> DataFrame:
    """For each UTC day, how many tickets hold each ``value`` after their last row of that day.

    Instead of a tickets x days grid, each ticket contributes +1 to its end-of-day value on the day
    it takes that value and -1 on its next change day; a running sum per value over the small
    (value, change day) table gives the counts, expanded over the days in between. The per-ticket
    window runs over one row per ticket and change day, bounded by the calendar span.
    """
    per_day = (rows.withColumn("day", epoch_to_utc_date("t"))
               .groupBy("ticket", "day")
               .agg(F.max_by(value, F.struct("t", "s", "g")).alias("v")))
    w = Window.partitionBy("ticket").orderBy("day")
    spans = per_day.select("day", "v", F.lead("day").over(w).alias("until"))
    deltas = (spans.where(F.col("v").isNotNull())
              .select("v", F.explode(F.array(
                  F.struct(F.col("day").alias("day"), F.lit(1).alias("delta")),
                  F.struct(F.col("until").alias("day"), F.lit(-1).alias("delta")))).alias("e"))
              .where(F.col("e.day").isNotNull())
              .groupBy("v", F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta")))
    ws = Window.partitionBy("v").orderBy("day")
    level = deltas.select("v", "day",
                          F.sum("delta").over(ws.rowsBetween(Window.unboundedPreceding, 0)).alias("tickets"),
                          F.lead("day").over(ws).alias("next_day"))
    return (level.where(F.col("tickets") > 0)
            .select(F.explode(F.sequence(F.col("day"),
                                         F.coalesce(F.date_sub(F.col("next_day"), 1), last_day))).alias("day"),
                    F.col("v").alias(name), F.col("tickets").cast("long").alias("tickets")))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC day, the number of tickets standing in each status at the end of the day
    (closed tickets keep counting under their status)."""
    last_day = _last_change_day(spark, data_dir)
    if last_day is None:
        return spark.createDataFrame([], "day date, status string, tickets bigint")
    return end_of_day_counts(_timeline_for(spark, data_dir), F.col("status"), "status", last_day)


def group_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC day, the number of tickets each assignment group holds at the end of the day
    (tickets not yet assigned, carrying '', are left out)."""
    last_day = _last_change_day(spark, data_dir)
    if last_day is None:
        return spark.createDataFrame([], "day date, group_name string, tickets bigint")
    group = F.when(F.col("group_name") != "", F.col("group_name"))
    return end_of_day_counts(_timeline_for(spark, data_dir), group, "group_name", last_day)


def ticket_first_assignment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket: its first change, its first assignment to a group and the hours in between
    (null when the ticket was never assigned)."""
    rows = _timeline_for(spark, data_dir)
    agg = rows.groupBy("ticket").agg(F.min("t").alias("t0"),
                                     F.min(F.when(F.col("assigned") == 1, F.col("t"))).alias("ta"))
    return agg.select("ticket", epoch_to_timestamp("t0").alias("first_change"),
                      epoch_to_timestamp("ta").alias("first_assignment"),
                      ((F.col("ta") - F.col("t0")) / F.lit(3600.0)).alias("hours_to_assignment"))


def resolution_curve(changes: DataFrame) -> DataFrame:
    """Share of tickets still unresolved after each number of whole hours (a Kaplan-Meier estimate).

    A ticket counts from its first status or group change to its first status in ``DONE_STATUSES``, later reopening aside. Tickets
    without one are still open: they count among those at risk up to the latest change of any ticket, and no
    longer, so that they neither lower nor raise the share. ``changes`` holds rows with both keys. A carried status
    begins at the row that sets it, so one aggregate per ticket finds both ends. What is left is one row per
    duration, at most the hours that the log spans.
    """
    status = matches_ci("fieldname", [STATUS_FIELD])
    rows = changes.where(matches_ci("fieldname", [STATUS_FIELD, GROUP_FIELD]))
    tickets = rows.groupBy("objectid").agg(
        F.min("restime").alias("start"), F.max("restime").alias("last"),
        F.min(F.when(status & F.col("fieldvalue").isin(*DONE_STATUSES), F.col("restime"))).alias("done"))
    until = tickets.agg(F.max("last").alias("until"))  # a single row
    end = F.coalesce("done", "until")
    by_hours = (tickets.join(F.broadcast(until)).groupBy(F.floor((end - F.col("start")) / 3600).alias("hours"))
                .agg(F.count(F.lit(1)).alias("tickets"), F.count("done").alias("resolved")))
    longer = Window.orderBy(F.desc("hours"))
    shorter = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staying = 1 - F.col("resolved") / F.col("at_risk")
    # A running product as the sum of logarithms; nobody is left once a factor is 0.
    share = F.when(F.min(staying).over(shorter) == 0, 0.0).otherwise(F.exp(F.sum(F.log(staying)).over(shorter)))
    return (by_hours.withColumn("at_risk", F.sum("tickets").over(longer)).where("resolved > 0")
            .select("hours", "at_risk", "resolved", share.alias("open_share")))


def ticket_resolution_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long tickets stay unresolved, tickets that are still open included without bias."""
    return resolution_curve(read_table(spark, data_dir, "ticket_changes").where("objectid IS NOT NULL AND restime IS NOT NULL"))


def ticket_resolution_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """By which statuses tickets reach their first resolution, how many take each path and how long it takes.

    Only a ticket's first row and those that change its status are gathered, and those up to its resolution, so a
    ticket with very many changes costs no more than the path it has in the result.
    """
    place = F.struct("t", "s", "g")
    changed = F.col("status").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status"))
    steps = write_table(
        _timeline_for(spark, data_dir).where(F.col("is_first") | changed)
        .select("ticket", "t", place.alias("place"), F.when(changed, F.col("status")).alias("status")),
        f"{run_dir(spark, 'ticket_resolution_paths')}/status_steps")
    ends = steps.where(F.col("status").isin(*DONE_STATUSES)).groupBy("ticket").agg(F.min("place").alias("end"))
    taken = (steps.join(ends, "ticket").where("place <= end").groupBy("ticket")
             .agg(F.array_sort(F.collect_list(F.when(F.col("status").isNotNull(), F.struct("place", "status")))).alias("steps"),
                  ((F.max("t") - F.min("t")) / F.lit(3600.0)).alias("hours"))
             .select(F.array_join("steps.status", " > ").alias("path"), "hours"))
    # Equal durations are counted first, so a path that most tickets take is not gathered ticket by ticket.
    return (taken.groupBy("path", "hours").agg(F.count(F.lit(1)).alias("n")).groupBy("path")
            .agg(F.sum("n").alias("tickets"), (F.sum("n") / F.lit(ends.count())).alias("share"),
                 F.expr("percentile(hours, 0.5, n)").alias("median_hours")))


# ------------------------------------------------------------------------------ log reports

def change_log_ordinal(spark: SparkSession, data_dir: str,
                       rows_per_segment: int | None = None) -> DataFrame:
    """Number every staged change 1..N in one global order (time, ticket, field, value).

    The ordinal is a segmented scan without a key: rows are cut into time ranges, numbered inside
    each range in parallel, and offset by the row counts of the earlier ranges. The log is
    hash-partitioned once by range; de-duplication and numbering both reuse that partitioning.
    """
    keys = ["objectid", "restime", "fieldname", "fieldvalue"]
    raw = read_table(spark, data_dir, "ticket_changes").where(
        F.col("objectid").isNotNull() & F.col("restime").isNotNull()).select(*keys)
    n_rows, cuts = segment_plan(raw.select("restime"), "restime", rows_per_segment)
    order = ["restime", "objectid", "fieldname", "fieldvalue"]
    if not cuts:
        out = ordered_scan(raw.distinct(), order, ordinal="ordinal", cut_points=[])
    else:
        seg = bucket_by_cut_points(raw, "restime", cuts, "_seg").repartition(
            shuffle_partitions(spark, n_rows), "_seg")
        staged = seg.select("_seg", *keys).distinct()
        out = ordered_scan(staged, order, ordinal="ordinal", segments=F.col("_seg"))
    return out.select("ordinal", *keys)


def ticket_conflicting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants where one field of a ticket (case-folded name) got two or more distinct values."""
    staged = staged_changes(spark, data_dir).where(
        F.col("fieldname").isNotNull() & F.col("fieldvalue").isNotNull())
    return (staged.groupBy(F.col("objectid").alias("ticket"), F.col("restime").alias("change_time"),
                           F.lower("fieldname").alias("field"))
            .agg(F.array_sort(F.collect_set("fieldvalue")).alias("field_values"))
            .where(F.size("field_values") >= 2)
            .select("ticket", "change_time", "field",
                    F.size("field_values").cast("long").alias("value_count"), "field_values"))


def ticket_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case-folded, space-trimmed field name: raw spellings, rows, tickets and distinct values."""
    staged = staged_changes(spark, data_dir)
    return (staged.groupBy(F.lower(F.trim("fieldname")).alias("field_key"))
            .agg(F.countDistinct("fieldname").alias("spellings"),
                 F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("objectid").alias("tickets"),
                 F.countDistinct("fieldvalue").alias("distinct_values")))


def ticket_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of the raw log: null keys, repeats, late exports, unused field names."""
    raw = read_table(spark, data_dir, "ticket_changes")
    change = ["objectid", "restime", "fieldname", "fieldvalue"]
    late = F.col("restime").isNotNull() & (
        F.unix_seconds("exported_at") - F.col("restime") > F.lit(86400))
    unused = F.col("fieldname").isNotNull() & ~matches_ci("fieldname", [STATUS_FIELD, GROUP_FIELD])
    # Repeats are counted in partitions of bounded size: a task that compared all rows of its input file would hold them all.
    dealt = raw.repartition(shuffle_partitions(spark, raw.count(), rows_per_partition=250_000), *change)
    rows = dealt.groupBy(*change, "exported_at").agg(F.count(F.lit(1)).alias("copies"))
    changes = rows.groupBy(*change).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("exports"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return changes.agg(
        total(F.col("copies")).alias("total_rows"),
        *[total(F.when(F.col(c).isNull(), F.col("copies"))).alias(f"null_{c}") for c in change],
        total(F.col("copies") - F.col("exports")).alias("exact_repeats"),
        total(F.col("copies") - 1).alias("repeated_changes"),
        total(F.col("late")).alias("late_rows"),
        total(F.when(unused, F.col("copies"))).alias("unused_fields"),
    )


def change_log_profile(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Job: monthly profiles of the log's columns, put together from a stored profile of each day's export.

    With ``target``, the daily profiles are kept there, and only rows exported after the last stored day are read.
    """
    job = "change_log_profile"
    log_rows = read_table(spark, data_dir, "ticket_changes")
    kept = target.read(job) if target and target.exists(job) else None
    last = kept.agg(F.max("load_day")).first()[0] if kept is not None else None
    if last is not None:
        log_rows = log_rows.where(F.col("exported_at") >= F.timestamp_seconds((F.unix_date(F.lit(last)) + 1) * 86400))
    daily = column_sketches(log_rows.withColumn("load_day", utc_date("exported_at")).drop("exported_at"), ["load_day"])
    stored = load(daily, job) if target is None else target.append(job, daily)
    months = merge_sketches(stored.withColumn("month", F.trunc("load_day", "month")), ["month"])
    return sketch_values(months, {"p50": 0.5, "p90": 0.9})


def top_busiest_tickets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tickets with the most staged changes, ranked 1..k (ties by smaller ticket)."""
    counts = staged_changes(spark, data_dir).groupBy(F.col("objectid").alias("ticket")).agg(
        F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.desc("changes"), F.asc("ticket")).limit(k)
    # Ranking k rows: a single small partition by construction.
    w = Window.orderBy(F.desc("changes"), F.asc("ticket"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ticket", "changes")


def ticket_duration_quantiles_approx(spark: SparkSession, data_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of interval hours per carried status (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so a status with billions of
    intervals costs a bounded sketch per task, never the full population.
    """
    rows = _timeline_for(spark, data_dir).where(
        F.col("status").isNotNull() & F.col("hours_open").isNotNull())
    q = F.percentile_approx("hours_open", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("status", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def ticket_distinct_daily_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: an HyperLogLog++ estimate of distinct tickets changed and the exact change count."""
    staged = staged_changes(spark, data_dir)
    return (staged.groupBy(epoch_to_utc_date("restime").alias("day"))
            .agg(F.approx_count_distinct("objectid", rsd).alias("tickets_approx"),
                 F.count(F.lit(1)).alias("changes")))
