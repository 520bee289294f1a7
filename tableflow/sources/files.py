"""File sources: delimited text extracts and folders of landed JSON payloads."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableflow.sources.tables import SCHEMAS


# Text that stands for a missing cell while reading, so that '' (quoted in the file) stays apart from null.
MISSING = "\0"


def csv_options(sep: str, encoding: str, multi_line: bool) -> dict[str, str]:
    """Reader options for quoted fields in which a doubled quote stands for one."""
    return {"sep": sep, "encoding": encoding, "multiLine": str(multi_line).lower(), "quote": '"', "escape": '"',
            "nullValue": MISSING, "emptyValue": "", "mode": "PERMISSIVE", "inferSchema": "false"}


def read_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
             schema: StructType | str | None = None, columns: list[str] | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read delimited text with a header row.

    Without ``schema`` every column is read as text (no inference), so malformed values survive to
    the cleansing step instead of failing the scan; ``columns`` fixes the expected header names.
    ``encoding`` covers legacy extracts such as ``windows-1251``. Quoted fields may hold line breaks; files known to
    have none can be split between tasks with ``multi_line=False``. An empty field is null, a quoted empty one is ``''``.
    """
    reader = spark.read.option("header", True).options(**csv_options(sep, encoding, multi_line))
    if schema is None and columns:
        schema = StructType([StructField(c, StringType(), True) for c in columns])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_by_header(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",", encoding: str = "UTF-8",
                       multi_line: bool = True) -> DataFrame:
    """``source_file`` and the text ``columns`` of all ``*.csv`` files under ``path``, matched by each file's own header.

    The files may order their columns differently, have others besides, or lack some (null then). Their header lines come from one
    aggregate, a row per file, which is joined to the rows read by position.
    """
    def files(reader: DataFrameReader) -> DataFrameReader:
        return reader.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)

    lines = files(spark.read).text(path).select(
        F.col("_metadata.file_path").alias("source_file"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("line")).alias("place"))
    heads = lines.groupBy("source_file").agg(F.min_by("value", "place").alias("head"))
    width = heads.agg(F.max(F.size(F.split("head", re.escape(sep))))).first()[0] or 1
    by_position = ", ".join(f"c{i} string" for i in range(width))
    options = csv_options(sep, encoding, multi_line)
    names = F.from_csv(F.regexp_replace("head", "^\ufeff", ""), by_position, options)
    heads = heads.select("source_file", F.array(*[names[f"c{i}"] for i in range(width)]).alias("names"))
    rows = (files(spark.read).option("header", True).options(**options).schema(by_position).csv(path)
            .select(F.col("_metadata.file_path").alias("source_file"), F.array(*[f"c{i}" for i in range(width)]).alias("cells")))
    return rows.join(heads, "source_file").select("source_file", *[
        F.get("cells", F.array_position("names", c).cast("int") - 1).alias(c) for c in columns])


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with a header: text as it is, nulls as empty fields, ``''`` as quoted ones."""
    df.write.mode(mode).options(header=True, sep=sep, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False).csv(path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read landed provider responses: JSON lines carrying the declared envelope
    (payload_id, service, city, fetched_at, landed_at, payload), the body kept as raw text."""
    return spark.read.schema(SCHEMAS["weather_payloads"]).option("mode", "PERMISSIVE").json(path)


def write_payloads(df: DataFrame, path: str, mode: str = "append") -> None:
    """Land payload envelopes as JSON lines (one file per task)."""
    df.write.mode(mode).json(path)
