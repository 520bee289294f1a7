"""Reshaping: long change logs to wide instants, tagged stacking, period expansion, tidy series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.functions.text import matches_ci


def align_changes(log: DataFrame, entity: str, time: str, field: str, value: str,
                  fields: Mapping[str, str], seq: str | None = None,
                  by: Sequence[str] = ()) -> DataFrame:
    """Long (entity, time, field, value) rows to one row per entity and instant with one column per
    requested field (``{output column: field name}``, names matched ignoring case).

    Each output column gets a ``has_<column>`` flag telling whether the instant had a row for that
    field (even with a null value). Without ``seq``, an instant with several values of a field gives
    one row per combination of values; with ``seq``, the non-null value of the field's row with the
    greatest ``seq`` wins and each instant gives one row. One aggregate per (entity, instant) replaces a spine
    and a self-join per field; ``by`` adds grouping columns that are functions of the instant.
    """
    flags = {out: matches_ci(field, [name]) for out, name in fields.items()}
    any_field = None
    for cond in flags.values():
        any_field = cond if any_field is None else any_field | cond
    rows = log.where(any_field)
    aggs: list[Column] = []
    for out, cond in flags.items():
        aggs.append(F.max(cond).alias(f"has_{out}"))
        if seq is None:
            aggs.append(F.collect_set(F.when(cond, F.struct(F.col(value).alias("v")))).alias(f"_{out}"))
        else:
            aggs.append(F.max_by(F.col(value), F.when(cond & F.col(value).isNotNull(), F.col(seq))).alias(out))
    keys = [F.col(entity), *[F.col(b) for b in by], F.col(time)]
    wide = rows.groupBy(*keys).agg(*aggs)
    if seq is not None:
        return wide
    for out in fields:
        wide = (wide.withColumn(f"_{out}", F.explode_outer(f"_{out}"))
                .withColumn(out, F.col(f"_{out}.v")).drop(f"_{out}"))
    return wide


def stack(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Stack frames by column name, adding ``tag`` with each frame's label (missing columns are null)."""
    out = None
    for label, df in frames.items():
        tagged = df.withColumn(tag, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to stack")
    return out


def expand_periods(df: DataFrame, n_col: str, out: str = "number") -> DataFrame:
    """One row per period 1..n for every row with ``n >= 1`` (rows with a null or smaller ``n``
    give nothing, as ``sequence(1, 0)`` would count down)."""
    valid = df.where(F.col(n_col) >= 1)
    return valid.select("*", F.explode(F.sequence(F.lit(1), F.col(n_col).cast("int"))).alias(out))


def to_series(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
              name: str = "metric", value: str = "value") -> DataFrame:
    """Tidy ``(ids..., metric, value)`` rows from wide metric columns, null values kept as rows."""
    return df.unpivot(list(ids), list(metrics), name, value)
