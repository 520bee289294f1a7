"""Column profiles: null and missing-value counts, type inference, mergeable sketches and dependencies between columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tableflow.functions.numbers import is_decimal_text, is_integer_text


def _q(name: str) -> Column:
    """Column reference that survives spaces, dots and Cyrillic in names."""
    return F.col(f"`{name}`")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row holding, per column, the number of null values ('' and 'NaN' text are not null)."""
    cols = list(columns or df.columns)
    return df.agg(*[F.count_if(_q(c).isNull()).alias(c) for c in cols])


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, exactly '' or text reading as NaN (any case, no spaces); NaN for float columns."""
    c = _q(column)
    dt = df.schema[column].dataType
    if isinstance(dt, StringType):
        return c.isNull() | (c == "") | (F.lower(c) == "nan")
    if isinstance(dt, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row holding, per column, the number of missing values as :func:`is_missing` defines."""
    cols = list(columns or df.columns)
    return df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in cols])


def null_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null counts as rows ``(col_name, null_count)``: one aggregate, then an unpivot."""
    cols = list(columns or df.columns)
    wide = null_counts(df, cols).select(*[F.col(f"`{c}`").cast("long").alias(f"c{i}") for i, c in enumerate(cols)])
    long = wide.unpivot([], [f"c{i}" for i in range(len(cols))], "_k", "null_count")
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"c{i}"), F.lit(c))])
    return long.select(names[F.col("_k")].alias("col_name"), "null_count")


# Candidate types, narrowest first, for inferring the type of a text column.
TYPE_ORDER = ("int", "bigint", "double", "timestamp", "string")
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _fits(c: Column, kind: str, timestamp_format: str) -> Column:
    if kind == "int":
        return is_integer_text(c) & c.try_cast("int").isNotNull()
    if kind == "bigint":
        return is_integer_text(c) & c.try_cast("bigint").isNotNull()
    if kind == "double":
        return is_decimal_text(c)
    if kind == "timestamp":
        return c.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(c, F.lit(timestamp_format)).isNotNull()
    raise ValueError(kind)


def infer_types(df: DataFrame, columns: Sequence[str] | None = None,
                timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Narrowest type every non-null, non-empty value of each text column converts to.

    One aggregate over the whole table counts, per column, the considered values and the failures
    of each candidate type; the result is one row per column ``(col_name, inferred_type, considered)``.
    A column with no considered values is ``string``.
    """
    cols = list(columns or df.columns)
    aggs: list[Column] = []
    for i, name in enumerate(cols):
        c = _q(name)
        considered = c.isNotNull() & (c != "")
        aggs.append(F.count_if(considered).alias(f"n{i}"))
        for kind in TYPE_ORDER[:-1]:
            aggs.append(F.count_if(considered & ~F.coalesce(_fits(c, kind, timestamp_format), F.lit(False)))
                        .alias(f"f{i}_{kind}"))
    wide = df.agg(*aggs)
    per_col = []
    for i, name in enumerate(cols):
        choice = F.lit("string")
        for kind in reversed(TYPE_ORDER[:-1]):
            choice = F.when(F.col(f"f{i}_{kind}") == 0, F.lit(kind)).otherwise(choice)
        choice = F.when(F.col(f"n{i}") == 0, F.lit("string")).otherwise(choice)
        per_col.append(F.struct(F.lit(name).alias("col_name"), choice.alias("inferred_type"),
                                F.col(f"n{i}").cast("long").alias("considered")))
    return wide.select(F.explode(F.array(*per_col)).alias("r")).select("r.*")


# Sketch sizes: distinct counts are off by 0.8 % (one standard deviation), ranks of quantiles by about 0.2 %.
DISTINCT_LG_K, QUANTILE_K = 14, 2000


def column_sketches(df: DataFrame, by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per group of ``by`` and column that can be merged with rows of other loads later.

    Holds ``total_rows``, ``nulls``, and sketches of the distinct values and of their sizes: a number's value, a text's length in
    characters. One pass over the data; a group of any size sends one row per task.
    """
    cols = list(columns or [c for c in df.columns if c not in by])

    def size(c: str) -> Column:
        return F.char_length(_q(c)) if isinstance(df.schema[c].dataType, StringType) else _q(c)

    counted = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total_rows"), *[e for i, c in enumerate(cols) for e in (
        F.count_if(_q(c).isNull()).alias(f"nulls{i}"), F.hll_sketch_agg(_q(c), DISTINCT_LG_K).alias(f"distinct{i}"),
        F.kll_sketch_agg_bigint(size(c).cast("long"), QUANTILE_K).alias(f"sizes{i}"))])
    return counted.select(*by, "total_rows", F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"nulls{i}").alias("nulls"), F.col(f"distinct{i}").alias("distinct_sketch"),
        F.col(f"sizes{i}").alias("size_sketch")) for i, c in enumerate(cols)])))


def merge_sketches(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of :func:`column_sketches` put together by ``by`` and column, in any order and grouping."""
    return profiles.groupBy(*by, "column_name").agg(
        F.sum("total_rows").alias("total_rows"), F.sum("nulls").alias("nulls"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"), F.kll_merge_agg_bigint("size_sketch", QUANTILE_K).alias("size_sketch"))


def sketch_values(profiles: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """``profiles`` with ``distinct_values`` and the named quantiles of sizes (null without values) in place of the sketches."""
    some = F.col("nulls") < F.col("total_rows")
    return profiles.select(
        *[c for c in profiles.columns if not c.endswith("_sketch")], F.hll_sketch_estimate("distinct_sketch").alias("distinct_values"),
        *[F.when(some, F.kll_sketch_get_quantile_bigint("size_sketch", F.lit(q))).alias(name) for name, q in quantiles.items()])


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """How far each of ``columns`` determines each other one, and the keys that stand for several values.

    Values are compared without surrounding spaces and in lower case; nulls and blanks do not count. The first result has a
    row per ordered pair: ``key_column``, ``dependent_column``, ``keys``, ``repeated_keys`` (on two rows or more), ``conflicting_keys``
    and ``depends`` (some keys repeat, and none conflicts). The second names the conflicting keys with their least and greatest
    value. A key is reduced to its count, least and greatest value before it is shuffled, so keys may be of any size.
    """
    values = {c: F.lower(F.trim(_q(c).cast("string"))) for c in columns}
    pairs = [(k, d) for k in columns for d in columns if k != d]
    cells = df.select(*[F.when(v != "", v).alias(c) for c, v in values.items()])
    rows = cells.select(F.inline(F.array(*[F.struct(
        F.lit(k).alias("key_column"), F.lit(d).alias("dependent_column"), _q(k).alias("key"), _q(d).alias("value")) for k, d in pairs])))
    per_key = rows.where("key IS NOT NULL AND value IS NOT NULL").groupBy("key_column", "dependent_column", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("least"), F.max("value").alias("greatest"))
    counts = per_key.groupBy("key_column", "dependent_column").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("rows") > 1).alias("repeated_keys"), F.count_if(F.col("least") != F.col("greatest")).alias("conflicting_keys"))
    every = df.sparkSession.createDataFrame(pairs, "key_column string, dependent_column string")
    found = every.join(counts, ["key_column", "dependent_column"], "left").na.fill(0)
    return (found.withColumn("depends", (F.col("repeated_keys") > 0) & (F.col("conflicting_keys") == 0)),
            per_key.where("least != greatest"))
