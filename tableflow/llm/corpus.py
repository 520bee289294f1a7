"""Reading the corpus tables and cutting lineage, shared by the corpus operations."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tableflow.sources.tables import shared_dir, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders written by ``cut`` since the innermost running ``settled`` job began.
_WRITTEN: ContextVar[list[str]] = ContextVar("written")


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """One corpus table with the columns its files carry."""
    return spark.read.parquet(table_path(data_dir, table))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and go on from the written copy.

    Unlike an RDD checkpoint, a Parquet copy is compressed, is read by column, and has a known size, so that
    Spark broadcasts it where it is small. The shuffle files behind it are dropped as soon as it is written; they
    would otherwise stay on the executors' disks until the driver collects its garbage.
    """
    spark = df.sparkSession
    path, before = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}", spark.conf.get(SHUFFLE_CLEANUP, "false")
    _WRITTEN.get([]).append(path)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def settled(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``job`` write its result and then remove the tables that it cut on the way there.

    Together these may be larger than the corpus, and nothing reads them once the result stands on its own.
    """
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        outer, written = _WRITTEN.get([]), []
        token = _WRITTEN.set(written)
        try:
            result = cut(job(*args, **kwargs))
            outer.append(written.pop())
        finally:
            _WRITTEN.reset(token)
            spark = SparkSession.active()
            for path in map(spark._jvm.org.apache.hadoop.fs.Path, written):
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return run
