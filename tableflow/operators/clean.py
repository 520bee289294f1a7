"""Cleansing building blocks: case-folded de-duplication, group-mean imputation, quarantine splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_casefold(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower-case ``columns`` (Unicode lower-casing, no trimming), then keep one row per distinct result."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns}).dropDuplicates()


def impute_mean(df: DataFrame, column: str, by: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: ``column``, or when null the mean of its non-null values in the same ``by`` group
    (null keys form one group; an all-null group stays null).

    A window partitioned by a low-cardinality key would put each whole group in one task, so the
    means are a partial-then-final aggregate (one row per group) joined back null-safely; adaptive
    execution turns that join into a broadcast once it has measured the tiny aggregate.
    """
    means = df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in by]).agg(F.avg(column).alias("_mean"))
    cond = None
    for k in by:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(means, on=cond, how="left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.coalesce(F.col(column).cast("double"), F.col("_mean")).alias(out))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check that fails (``checks`` holds ``(name, failed)`` pairs), else null."""
    expr = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
