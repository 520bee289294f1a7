"""Folders of landed extracts in mixed formats, read into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tableflow.operators.reshape import stack
from tableflow.sources.files import read_csv_by_header
from tableflow.sources.workbooks import read_workbooks, timestamp_text


def read_extracts(spark: SparkSession, path: str, schema: StructType | str, timestamp_format: str | None = None,
                  sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """All rows of the ``*.csv`` and ``*.xlsx`` files under ``path`` with the columns of ``schema``.

    Every file has a header row (workbooks: in their first sheet) and its own column order. ``source_file`` and ``source_format``
    (``text`` or ``workbook``) tell where a row comes from. Text is kept as it is, a missing cell apart from an empty one.
    Values that do not fit their declared type become null; ``timestamp_format`` is the pattern of timestamps, taken as UTC.
    """
    fields = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields
    as_text = StructType()
    for f in fields:
        as_text.add(f.name, "string")
    rows = stack({
        "text": read_csv_by_header(spark, path, as_text.names, sep, encoding),
        "workbook": read_workbooks(spark, path, schema=as_text).withColumnRenamed("_file", "source_file").drop("_sheet", "_row"),
    }, "source_format")

    def typed(f):
        cell = F.col(f.name)
        return timestamp_text(cell, timestamp_format) if isinstance(f.dataType, TimestampType) else cell.try_cast(f.dataType)

    return rows.select(*[typed(f).alias(f.name) for f in fields], "source_file", "source_format")
