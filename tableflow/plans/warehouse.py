"""Load the main tables of all domains into one named target."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tableflow.plans import borrowers, catalog, loans, sheets, tickets, weather
from tableflow.sources.tables import run_dir
from tableflow.sources.targets import Target

# Each table with its way of loading and the job that loads it.
LOADS = [
    ("ticket_timeline", "replace", tickets.ticket_timeline),
    ("cleanse_borrowers_clean", "replace", borrowers.cleanse_borrowers_clean),
    ("normalize_enrolments_rows", "replace", sheets.normalize_enrolments_rows),
    ("loan_cumulative", "append", loans.loan_cumulative),
    ("catalog_upsert_latest", "merge", catalog.catalog_upsert_latest),
    ("weather_readings", "merge", weather.weather_readings),
]


def load_warehouse(spark: SparkSession, data_dir: str, target: Target) -> dict[str, int]:
    """Run every load once and return the number of rows that each table then holds."""
    for _, _, job in LOADS:
        job(spark, data_dir, target=target)
    return {name: target.read(name).count() for name, _, _ in LOADS}


def warehouse_refresh(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Job: load the target twice from the same input and report each table's rows after either run.

    Replaced and merged tables must not grow on a rerun; the appended one doubles. Without ``target``, a new and
    empty database on the shared folder is used.
    """
    target = target or Target(spark, f"warehouse_{uuid.uuid4().hex}", run_dir(spark, "warehouse_refresh"))
    first, second = load_warehouse(spark, data_dir, target), load_warehouse(spark, data_dir, target)
    return spark.createDataFrame([(name, mode, first[name], second[name]) for name, mode, _ in LOADS],
                                 "table_name string, load_mode string, first_rows long, second_rows long")
