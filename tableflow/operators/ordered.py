"""Order-dependent window work that never funnels a hot key, or the whole table, into one task.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task, and a window with
no ``partitionBy`` sends the whole table to one task. Both break when one key holds a large share of
the rows. :func:`ordered_scan` runs the same computations as a *segmented scan*:

1. keys with more rows than a row budget are cut into segments: ranges of the leading order column, with cut points
   from approximate quantiles of those keys' rows; every other key stays in one piece;
2. the window runs inside each piece;
3. each segment of a cut key is summarised by one row (row count, sums, last non-null values, first and last rows);
4. a window over the small summary gives every segment its carry-in from earlier segments;
5. the carry-in is joined back on (key, segment) and combined with the local result.

The summary has rows for cut keys only, and these have many rows per segment, so it is orders of magnitude
smaller than the input however many keys there are. The join back only shuffles that small side: the large side keeps the
partitioning of step 2. When no key exceeds the budget, the scan is a single plain window.
A scan without a key treats the whole table as one key.

Supported computations, all in one pass and all sharing one sort:

* ``fills``         last non-null value up to and including the row (fill-down, carried state);
* ``fills_before``  last non-null value strictly before the row;
* ``sums``          running sum up to and including the row (null while every input so far is null);
* ``ordinal``       1-based row number;
* ``nexts``/``prevs`` the value on the following / preceding row (lead / lag);
* ``firsts``        the value on the key's first row;
* ``is_first``/``is_last`` flags for the key's first and last rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SEGMENT = 2_000_000
# Session setting that overrides the segment size for every scan of the session.
ROWS_PER_SEGMENT_CONF = "spark.tableflow.rowsPerSegment"
# Planned rows per partition of an explicit shuffle (see shuffle_partitions).
DEFAULT_ROWS_PER_PARTITION = 1_000_000

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing
_CUR = Window.currentRow


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def rows_per_segment_for(spark, given: int | None = None) -> int:
    """The segment size: ``given``, else the session setting ``spark.tableflow.rowsPerSegment``,
    else :data:`DEFAULT_ROWS_PER_SEGMENT`."""
    if given:
        return int(given)
    return int(spark.conf.get(ROWS_PER_SEGMENT_CONF, str(DEFAULT_ROWS_PER_SEGMENT)))


def segment_plan(stats: DataFrame, column: str, rows_per_segment: int | None = None,
                 relative_error: float = 0.001) -> tuple[int, list[float]]:
    """Row count of ``column`` and cut points splitting it into ranges of at most about
    ``rows_per_segment`` rows (see :func:`rows_per_segment_for`).

    One aggregate over a single (pruned) column, plus one for the quantiles when more than one
    segment is needed; only ``ceil(n / rows_per_segment)`` numbers reach the driver.
    """
    rows_per_segment = rows_per_segment_for(stats.sparkSession, rows_per_segment)
    row = stats.agg(F.count(F.col(column)).alias("n")).first()
    n = int(row["n"]) if row else 0
    k = math.ceil(n / rows_per_segment) if n else 0
    if k <= 1:
        return n, []
    probs = [i / k for i in range(1, k)]
    # The sketch must resolve ranks finer than one segment, so its accuracy grows with k.
    accuracy = max(int(1 / relative_error), 8 * k)
    cut = stats.agg(
        F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("q")).first()["q"]
    return n, sorted({float(x) for x in cut if x is not None})


def shuffle_partitions(spark, n_rows: int, rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION) -> int:
    """Partitions for an explicit shuffle of ``n_rows``: the session default, raised so that no
    partition is planned above ``rows_per_partition`` rows (adaptive execution may coalesce them)."""
    default = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(default, math.ceil(n_rows / rows_per_partition))


def range_cut_points(stats: DataFrame, column: str, rows_per_segment: int | None = None,
                     relative_error: float = 0.001) -> list[float]:
    """Cut points that split ``column`` into ranges of at most about ``rows_per_segment`` rows;
    ``[]`` when everything fits in one segment (see :func:`segment_plan`)."""
    return segment_plan(stats, column, rows_per_segment, relative_error)[1]


def large_keys(rows: DataFrame, keys: Sequence[str], column: str,
               rows_per_segment: int | None = None) -> tuple[int, DataFrame | None, list[float]]:
    """Row count of ``rows``, its keys with more rows than a segment holds (None without any), and points that cut those keys'
    ``column`` into ranges.

    Small tables cost one count. At most one key per ``rows_per_segment`` rows reaches the driver.
    """
    budget = rows_per_segment_for(rows.sparkSession, rows_per_segment)
    n = rows.count()
    if n <= budget:
        return n, None, []
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > budget).select(*keys)
    large = rows.sparkSession.createDataFrame(found.collect(), found.schema)
    cuts = range_cut_points(_marked(rows, keys, large).where("_large"), column, budget)
    return n, (large if cuts else None), cuts


def _marked(df: DataFrame, keys: Sequence[str], large: DataFrame) -> DataFrame:
    """``df`` with ``_large``: whether the row's key is one of ``large``, a few keys compared null-safely."""
    few = F.broadcast(large.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.lit(True).alias("_large")))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    return df.join(few, same, "left").select(*df.columns, F.coalesce("_large", F.lit(False)).alias("_large"))


def segment_large_keys(df: DataFrame, keys: Sequence[str], large: DataFrame, column: str, cuts: Sequence[float],
                       out: str) -> DataFrame:
    """Add ``out``: 0 for keys in one piece, and from 1 on the range of ``column`` for the ``large`` ones."""
    ranged = bucket_by_cut_points(_marked(df, keys, large), column, cuts, out)
    return ranged.withColumn(out, F.when(F.col("_large"), F.col(out) + 1).otherwise(F.lit(0))).drop("_large")


def in_ranges(df: DataFrame, segment: str) -> DataFrame:
    """The rows of the keys that :func:`segment_large_keys` cut into ranges."""
    # True from 1 on, as a random number lies in [0, 1). Spark does not move such a filter below a shuffle, so a shuffle of
    # all rows serves this branch of a plan too.
    return df.where(F.col(segment) > F.rand())


def bucket_by_cut_points(df: DataFrame, column: str, cut_points: Sequence[float], out: str) -> DataFrame:
    """Add ``out``, the index of the range of ``column`` among sorted ``cut_points`` (binary search
    in the JVM). Equal values always share a range; nulls go to range 0."""
    if not cut_points:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    tmp = f"{out}__src"
    splits = [-math.inf, *cut_points, math.inf]
    staged = df.withColumn(tmp, F.coalesce(F.col(column).cast("double"), F.lit(-math.inf)))
    # Never null (the input is coalesced above); declaring it non-nullable keeps the optimizer from
    # adding a not-null filter to only some branches of a plan, which would stop shuffle reuse.
    return (Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
            .transform(staged).drop(tmp)
            .withColumn(out, F.coalesce(F.col(out).cast("int"), F.lit(0))))


def ordered_scan(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    *,
    fills: Mapping[str, str] | None = None,
    fills_before: Mapping[str, str] | None = None,
    sums: Mapping[str, str] | None = None,
    ordinal: str | None = None,
    nexts: Mapping[str, str] | None = None,
    prevs: Mapping[str, str] | None = None,
    firsts: Mapping[str, str] | None = None,
    is_first: str | None = None,
    is_last: str | None = None,
    segment_by: str | None = None,
    stats: DataFrame | None = None,
    rows_per_segment: int | None = None,
    cut_points: Sequence[float] | None = None,
    segments: Column | None = None,
    large_keys_only: bool = False,
    large_rows: DataFrame | None = None,
    non_null_keys: bool = False,
) -> DataFrame:
    """Add ordered-scan columns to ``df`` (see the module docstring); output maps name -> input column.

    ``order_by`` must be a total order within ``partition_by`` for ordinals, leads and lags to be
    deterministic. ``segment_by`` names a numeric column, non-decreasing in that order, used to cut
    segments (by default the first ``order_by`` column when it is a name); ``stats`` is an optional
    cheaper DataFrame holding that column and the keys for finding large keys and cut points. ``cut_points`` skips that
    computation and cuts every key (``[]`` forces one piece per key). ``segments`` instead gives the
    segment of each row directly: any orderable expression (a struct for a lexicographic key) that
    never decreases along the order, such as (file, block of rows) for a whole-folder scan. With ``large_keys_only`` it comes from
    :func:`segment_large_keys`; ``large_rows`` then may give the rows of the cut keys once more, where that is cheaper than to
    find them in ``df``.
    ``non_null_keys`` declares that ``partition_by`` holds no nulls (the caller filtered them or the
    data promises it); otherwise nullable keys are carried as (is-null flag, null-filled value)
    pairs so that rows with a null key keep their carry-in.
    """
    fills, fills_before, sums = dict(fills or {}), dict(fills_before or {}), dict(sums or {})
    nexts, prevs, firsts = dict(nexts or {}), dict(prevs or {}), dict(firsts or {})
    order = _order_cols(order_by)
    part, columns = list(partition_by), df.columns

    if segments is not None:
        cut_points = None
    elif cut_points is None:
        seg_col = segment_by or (order_by[0] if isinstance(order_by[0], str) else None)
        if seg_col is None:
            cut_points = []
        else:
            src = stats if stats is not None else df
            if part:
                _, large, cut_points = large_keys(src.select(*{*part, seg_col}), part, seg_col, rows_per_segment)
                if large is not None:
                    df = segment_large_keys(df, part, large, seg_col, cut_points, "_seg")
                    segments, large_keys_only = F.col("_seg"), True
            else:
                cut_points = range_cut_points(src.select(seg_col), seg_col, rows_per_segment)
    if segments is None and not cut_points:
        return _plain_scan(df, order, part, fills, fills_before, sums, ordinal, nexts, prevs,
                           firsts, is_first, is_last)

    if segments is not None:
        d = df.withColumn("_seg", segments)
    else:
        d = bucket_by_cut_points(df, segment_by or order_by[0], cut_points, "_seg")
    d, keys = _join_keys(d, part, non_null_keys)
    part = keys
    spart = [*part, "_seg"]
    w = Window.partitionBy(*spart).orderBy(*order)
    w_run = w.rowsBetween(_UNB, _CUR)
    w_before = w.rowsBetween(_UNB, -1)

    local_cols: list[Column] = [F.row_number().over(w).alias("_lrn")]
    local_cols += [F.last(c, True).over(w_run).alias(f"_lf_{o}") for o, c in fills.items()]
    local_cols += [F.last(c, True).over(w_before).alias(f"_lx_{o}") for o, c in fills_before.items()]
    local_cols += [F.sum(c).over(w_run).alias(f"_ls_{o}") for o, c in sums.items()]
    local_cols += [F.lead(c).over(w).alias(f"_ln_{o}") for o, c in nexts.items()]
    local_cols += [F.lag(c).over(w).alias(f"_lp_{o}") for o, c in prevs.items()]
    if large_keys_only:  # keys in one piece find these here; cut keys get them from the summary
        local_cols += [F.first(c).over(w_run).alias(f"_l1_{o}") for o, c in firsts.items()]
        local_cols.append(F.lead(F.lit(1)).over(w).isNull().alias("_llast"))
    local = d.select("*", *local_cols)

    # One summary row per segment; ``ord`` orders rows inside a segment as the window does.
    ord_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in _plain_order_exprs(order_by)])
    seg_aggs: list[Column] = [F.count(F.lit(1)).alias("_cnt")]
    for o, c in {**fills, **fills_before}.items():
        seg_aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ord_key)).alias(f"_sl_{o}"))
    seg_aggs += [F.sum(c).alias(f"_ss_{o}") for o, c in sums.items()]
    seg_aggs += [F.min_by(F.col(c), ord_key).alias(f"_sf_{o}") for o, c in {**nexts, **firsts}.items()]
    seg_aggs += [F.max_by(F.col(c), ord_key).alias(f"_se_{o}") for o, c in prevs.items()]
    if large_rows is not None:
        cut_rows = _join_keys(large_rows.withColumn("_seg", segments), list(partition_by), non_null_keys)[0]
    else:
        cut_rows = in_ranges(d, "_seg") if large_keys_only else d
    summary = cut_rows.groupBy(*spart).agg(*seg_aggs)

    ws = Window.partitionBy(*part).orderBy("_seg") if part else Window.orderBy("_seg")
    ws_before = ws.rowsBetween(_UNB, -1)
    carry_cols: list[Column] = [
        F.col("_cnt"),
        F.coalesce(F.sum("_cnt").over(ws_before), F.lit(0)).alias("_cc"),
        (F.row_number().over(ws) == 1).alias("_cfirst"),
        F.lead(F.lit(1)).over(ws).isNull().alias("_clast"),
    ]
    carry_cols += [F.last(f"_sl_{o}", True).over(ws_before).alias(f"_cf_{o}")
                   for o in {**fills, **fills_before}]
    carry_cols += [F.sum(f"_ss_{o}").over(ws_before).alias(f"_cs_{o}") for o in sums]
    carry_cols += [F.lead(f"_sf_{o}").over(ws).alias(f"_cn_{o}") for o in nexts]
    carry_cols += [F.lag(f"_se_{o}").over(ws).alias(f"_cp_{o}") for o in prevs]
    carry_cols += [F.first(f"_sf_{o}").over(ws.rowsBetween(_UNB, _CUR)).alias(f"_c1_{o}") for o in firsts]
    carry = summary.select(*spart, *carry_cols)

    # Every join key is non-null (see _join_keys), so this equi-join keeps the large side's
    # partitioning by (key, segment) and only the small carry side moves.
    j = local.join(carry, on=spart, how="left" if large_keys_only else "inner")
    whole = F.col("_cnt").isNull()  # the key is in one piece and has no carry-in
    out: dict[str, Column] = {}
    if ordinal:
        out[ordinal] = (F.col("_lrn") + F.coalesce("_cc", F.lit(0))).cast("long")
    for o in fills:
        out[o] = F.coalesce(F.col(f"_lf_{o}"), F.col(f"_cf_{o}"))
    for o in fills_before:
        out[o] = F.coalesce(F.col(f"_lx_{o}"), F.col(f"_cf_{o}"))
    for o in sums:
        ls, cs = F.col(f"_ls_{o}"), F.col(f"_cs_{o}")
        out[o] = F.when(ls.isNull() & cs.isNull(), F.lit(None)).otherwise(
            F.coalesce(ls, F.lit(0)) + F.coalesce(cs, F.lit(0))).cast(_sum_type(df, sums[o]))
    for o in nexts:
        out[o] = F.when(F.col("_lrn") == F.col("_cnt"), F.col(f"_cn_{o}")).otherwise(F.col(f"_ln_{o}"))
    for o in prevs:
        out[o] = F.when(F.col("_lrn") == 1, F.col(f"_cp_{o}")).otherwise(F.col(f"_lp_{o}"))
    for o in firsts:
        out[o] = F.when(whole, F.col(f"_l1_{o}")).otherwise(F.col(f"_c1_{o}")) if large_keys_only else F.col(f"_c1_{o}")
    if is_first:
        out[is_first] = F.coalesce("_cfirst", F.lit(True)) & (F.col("_lrn") == 1)
    if is_last:
        last = F.col("_clast") & (F.col("_lrn") == F.col("_cnt"))
        out[is_last] = F.when(whole, F.col("_llast")).otherwise(last) if large_keys_only else last
    keep = columns
    return j.select(*keep, *[e.alias(n) for n, e in out.items()])


def _sentinel(dtype) -> Column | None:
    """A typed stand-in for null in a key; the is-null flag beside it keeps the two apart."""
    from pyspark.sql import types as T

    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.DateType,)):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    return None


def _join_keys(df: DataFrame, part: list[str], non_null_keys: bool) -> tuple[DataFrame, list[str]]:
    """Key columns safe for equi-joins: as they are when non-null, else (flag, filled) pairs."""
    keys: list[str] = []
    added: dict[str, Column] = {}
    for i, c in enumerate(part):
        field = df.schema[c]
        if non_null_keys or not field.nullable:
            keys.append(c)
            continue
        fill = _sentinel(field.dataType)
        value = F.coalesce(F.col(c), fill) if fill is not None else F.coalesce(F.col(c).cast("string"), F.lit(""))
        added[f"_kn{i}"] = F.col(c).isNull()
        added[f"_kv{i}"] = value
        keys += [f"_kn{i}", f"_kv{i}"]
    return (df.withColumns(added) if added else df), keys


def _plain_order_exprs(order_by: Sequence[str | Column]) -> list[str | Column]:
    """Order columns without direction, for building a struct that sorts like the window.

    Struct comparison puts nulls first, matching the ascending, nulls-first window order used here.
    """
    out: list[str | Column] = []
    for c in order_by:
        if not isinstance(c, str):
            raise TypeError("segmented scans need order_by given as column names (ascending, nulls first)")
        out.append(c)
    return out


def _sum_type(df: DataFrame, column: str) -> str:
    """Type of ``sum(column)`` as Spark types it (decimal(p,s) -> decimal(p+10,s), ints -> bigint)."""
    dt = df.schema[column].dataType
    name = dt.simpleString()
    if name.startswith("decimal"):
        return f"decimal({min(38, dt.precision + 10)},{dt.scale})"
    if name in ("tinyint", "smallint", "int", "bigint"):
        return "bigint"
    return "double"


def _plain_scan(df, order, part, fills, fills_before, sums, ordinal, nexts, prevs, firsts,
                is_first, is_last) -> DataFrame:
    """The single-segment case: one window specification, one sort."""
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    w_run = w.rowsBetween(_UNB, _CUR)
    w_all = w.rowsBetween(_UNB, _UNF)
    cols: list[Column] = []
    if ordinal:
        cols.append(F.row_number().over(w).cast("long").alias(ordinal))
    cols += [F.last(c, True).over(w_run).alias(o) for o, c in fills.items()]
    cols += [F.last(c, True).over(w.rowsBetween(_UNB, -1)).alias(o) for o, c in fills_before.items()]
    cols += [F.sum(c).over(w_run).alias(o) for o, c in sums.items()]
    cols += [F.lead(c).over(w).alias(o) for o, c in nexts.items()]
    cols += [F.lag(c).over(w).alias(o) for o, c in prevs.items()]
    cols += [F.first(c).over(w_all).alias(o) for o, c in firsts.items()]
    if is_first:
        cols.append((F.row_number().over(w) == 1).alias(is_first))
    if is_last:
        cols.append(F.lead(F.lit(1)).over(w).isNull().alias(is_last))
    return df.select("*", *cols)


def fill_forward(df: DataFrame, columns: Sequence[str], order_by: Sequence[str],
                 partition_by: Sequence[str] = (), **kw) -> DataFrame:
    """Replace nulls in ``columns`` with the nearest earlier non-null value in the given order;
    leading nulls stay. Without ``partition_by`` the fill runs over the whole table."""
    tmp = {f"_ff_{c}": c for c in columns}
    out = ordered_scan(df, order_by, partition_by, fills=tmp, **kw)
    return out.select(*[F.col(f"_ff_{c}").alias(c) if c in columns else F.col(c) for c in df.columns])


def running_total(df: DataFrame, sums: Mapping[str, str], order_by: Sequence[str],
                  partition_by: Sequence[str] = (), keep_nulls: bool = False, **kw) -> DataFrame:
    """Add inclusive running sums ``{out: column}``; with ``keep_nulls`` a null input gives a null
    total on its own row (the sum of the other rows carries on past it)."""
    out = ordered_scan(df, order_by, partition_by, sums=sums, **kw)
    if keep_nulls:
        out = out.withColumns({o: F.when(F.col(c).isNotNull(), F.col(o)) for o, c in sums.items()})
    return out


def with_ordinal(df: DataFrame, name: str, order_by: Sequence[str],
                 partition_by: Sequence[str] = (), **kw) -> DataFrame:
    """Add a gap-free 1-based ordinal in the given order (whole table without ``partition_by``)."""
    return ordered_scan(df, order_by, partition_by, ordinal=name, **kw)


def first_n(df: DataFrame, n: int, order_by: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Keep the first ``n`` rows of each group in the given order.

    Per group this is a ranking filter that Spark plans as a per-group limit before the shuffle
    (``InferWindowGroupLimit``), so a hot group sends at most ``n`` rows per map task; over the whole
    table it is a top-n sort (``TakeOrderedAndProject``) that never sorts the full table in one task.
    """
    order = _order_cols(order_by)
    if not partition_by:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def time_to_next(df: DataFrame, entity: Sequence[str], time: str, order_by: Sequence[str] | None = None,
                 out: str = "hours", unit_seconds: float = 3600.0, last: float | None = None,
                 **kw) -> DataFrame:
    """Add ``out``: time from each row to the entity's next row in ``unit_seconds``; the last row
    gets ``last`` (null by default). ``time`` holds epoch seconds."""
    kw.setdefault("segment_by", time)
    scanned = ordered_scan(df, list(order_by or [time]), entity, nexts={"_next_t": time}, **kw)
    gap = (F.col("_next_t") - F.col(time)) / F.lit(float(unit_seconds))
    if last is not None:
        gap = F.coalesce(gap, F.lit(float(last)))
    return scanned.withColumn(out, gap).drop("_next_t")


def seed_first(df: DataFrame, column: str, value, condition: Column, partition_by: Sequence[str],
               order_by: Sequence[str], **kw) -> DataFrame:
    """On each group's first row, replace ``column`` with ``value`` where ``condition`` holds."""
    scanned = ordered_scan(df, order_by, partition_by, is_first="_first", **kw)
    seeded = F.when(F.col("_first") & condition, F.lit(value)).otherwise(F.col(column))
    return scanned.withColumn(column, seeded).drop("_first")
