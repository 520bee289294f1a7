"""Helpers to compare a Spark result with DuckDB result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "ticket_changes", "weather_payloads", "borrowers", "players", "enrolment_sheet", "staff_sheet",
    "staff_sheet_later", "catalog_incoming", "loan_terms", "loan_schedule", "loan_sheet_terms",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"spark rows {sum(got.values())} vs DuckDB {sum(want.values())}; "
            f"unexpected {extra}; missing {missing}")


def table_dirs(root: str) -> list[str]:
    """The smallest scale and, when present, the copy with nulls and repeated keys."""
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
