"""Database tables over JDBC: parallel reads, overwrite and append, typed reloads and keyed loads.

Connection settings always come from the caller (URL, user, password, driver); nothing is embedded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableflow.sources.sinks import cast_to_schema, require_unique_keys


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, *, query: str | None = None,
              properties: Mapping[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000,
              push_down_predicate: bool = True) -> DataFrame:
    """Read a table, or the result of ``query`` run by the database.

    With ``partition_column`` and bounds the read is split into ``num_partitions`` range queries
    that run in parallel; otherwise a single connection reads everything. Filters applied later are
    pushed into the database query when ``push_down_predicate`` is on.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    reader = reader.option("pushDownPredicate", push_down_predicate)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    if partition_column:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", *,
               properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
               column_types: str | None = None, table_options: str | None = None,
               num_partitions: int | None = None) -> None:
    """Write ``df`` to a table: ``overwrite`` drops and recreates it, ``append`` adds rows.

    ``column_types`` (``createTableColumnTypes``) and ``table_options`` (``createTableOptions``)
    declare the created table; ``num_partitions`` caps concurrent connections.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if table_options:
        writer = writer.option("createTableOptions", table_options)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def reload_table(df: DataFrame, url: str, table: str, schema: StructType | str, *,
                 column_types: str | None = None, table_options: str | None = None,
                 properties: Mapping[str, str] | None = None) -> None:
    """Drop the target, recreate it with declared types and load ``df`` cast to ``schema``."""
    write_jdbc(cast_to_schema(df, schema), url, table, "overwrite", properties=properties,
               column_types=column_types, table_options=table_options)


def load_keyed_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str], schema: StructType | str, *,
                    column_types: str | None = None, table_options: str | None = None,
                    properties: Mapping[str, str] | None = None) -> None:
    """Load rows under a composite key: refuse null or repeated keys before touching the target."""
    require_unique_keys(df, keys)
    reload_table(df, url, table, schema, column_types=column_types, table_options=table_options,
                 properties=properties)
