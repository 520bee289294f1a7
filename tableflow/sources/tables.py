"""Declared schemas of the raw inputs and readers that apply them.

Every job reads its input with an explicit schema instead of trusting whatever the file carries,
so a column that changes type upstream fails loudly at the scan rather than deep inside a job.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Declared envelope of every raw table the jobs consume (Spark DDL).
SCHEMAS: dict[str, str] = {
    "ticket_changes": (
        "objectid BIGINT, restime BIGINT, fieldname STRING, fieldvalue STRING, exported_at TIMESTAMP"
    ),
    "weather_payloads": (
        "payload_id BIGINT, service STRING, city STRING, fetched_at TIMESTAMP, "
        "landed_at TIMESTAMP, payload STRING"
    ),
    "borrowers": (
        "children STRING, days_employed STRING, dob_years STRING, education STRING, "
        "family_status STRING, gender STRING, income_type STRING, debt STRING, "
        "total_income STRING, purpose STRING"
    ),
    "players": (
        "name STRING, nationality STRING, club STRING, preferred_foot STRING, position STRING, age STRING"
    ),
    "enrolment_sheet": (
        "sheet_file STRING, sheet_row BIGINT, subject_code BIGINT, subject STRING, teacher STRING, "
        "student_code BIGINT, student_surname STRING, student_first_name STRING"
    ),
    "staff_sheet": (
        "sheet_file STRING, sheet_row BIGINT, employee_id STRING, name STRING, job_code STRING, "
        "job STRING, city STRING, department STRING"
    ),
    "staff_sheet_later": (
        "sheet_file STRING, sheet_row BIGINT, employee_id STRING, name STRING, job_code STRING, "
        "job STRING, city STRING, department STRING"
    ),
    "catalog_incoming": (
        "id STRING, category_id STRING, rate STRING, title STRING, author STRING, landed_at TIMESTAMP"
    ),
    "loan_terms": (
        "term_id BIGINT, loan_id BIGINT, scenario INT, periods INT, payment DECIMAL(18,2), "
        "principal DECIMAL(18,2), interest DECIMAL(18,2), opening DECIMAL(18,2), rate DECIMAL(9,4)"
    ),
    "loan_sheet_terms": (
        "term_id BIGINT, loan_id BIGINT, sheet STRING, periods INT, payment DECIMAL(18,2), "
        "principal DECIMAL(18,2), interest DECIMAL(18,2), opening DECIMAL(18,2), rate DECIMAL(9,4)"
    ),
    "loan_schedule": (
        "loan_id BIGINT, sheet STRING, number INT, month DATE, payment_amount DECIMAL(18,2), "
        "principal_payment DECIMAL(18,2), interest_payment DECIMAL(18,2), balance DECIMAL(18,2)"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; column pruning and filters reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Jobs write their staged and final tables below it so that lineage can be cut with a real,
    shared copy that survives the loss of an executor. When the setting is absent, the checkpoint folder
    of the Spark context is used. A session that runs in one process (a laptop or a unit test) may go
    without either and gets a fresh private folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not path and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(path or tempfile.mkdtemp(prefix="tableflow-"))
    return (path or context.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder below :func:`shared_dir` that belongs to one run of ``job`` and no other."""
    return os.path.join(shared_dir(spark), "tableflow", job, uuid.uuid4().hex)
