"""Table sinks on shared storage: replace, append, quarantine and keyed loads.

A job's output is written as Parquet and read back, so the returned DataFrame's lineage starts at
the written copy: a lost executor re-reads files instead of recomputing the whole plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LoadRefused(ValueError):
    """Raised when a load fails validation; the target is left as it was."""


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (``overwrite`` replaces, ``append`` adds) and read it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cast_to_schema(df: DataFrame, ddl: "str | StructType") -> DataFrame:
    """Cast and order the columns of ``df`` to a declared schema (DDL text or ``StructType``)."""
    schema = ddl if isinstance(ddl, StructType) else StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are null or occur more than once: one row per offending key with its count.

    A partial-then-final aggregate, so even a hot key costs one row per map task in the shuffle.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("occurrences"), F.max(null_key).alias("has_null"))
              .where((F.col("occurrences") > 1) | F.col("has_null")))


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Refuse a load whose key repeats or holds a null; only a bounded sample reaches the driver."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise LoadRefused(f"key {list(keys)} is null or repeated, e.g. {[r.asDict() for r in bad]}")


def load_keyed(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Validate the composite key first, then replace the target; a refused load writes nothing."""
    require_unique_keys(df, keys)
    return write_table(df, path, "overwrite")
