"""Incremental jobs: keep keyed tables current as new files land, across stops and restarts.

Each job reads the landing files as a Structured Streaming source and handles every micro-batch in
``foreachBatch`` with an exact, idempotent keyed merge into a :class:`BucketStore`:

1. the batch is reduced to its keys' hash buckets (at most ``buckets`` distinct values);
2. the current rows of those buckets are read back and merged with the batch;
3. the merged rows are checkpointed to shared storage (cutting the lineage) and written as a new
   version of just those buckets; a manifest row per bucket then makes the version current;
4. derived tables (the ticket timeline, hourly windows) are recomputed for the same buckets only.

Storage is append-only: nothing written earlier is modified or deleted, so a reader never sees a
half-replaced table, and a batch that is replayed after a failure simply writes a newer version.
Progress lives in the stream checkpoint, so a restart resumes after the last committed batch, and a
run with no new files starts no batch. Late rows are merged like any other row: nothing is dropped
by a watermark, and a superseded reading is replaced rather than counted twice.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tableflow.plans.tickets import stage_changes, timeline_rows, timeline_view
from tableflow.plans.weather import harmonize_readings
from tableflow.sources.tables import SCHEMAS, shared_dir

log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 64
# Folder key of a bucket version; named so that it cannot clash with a stored column.
VERSION_KEY = "tf_version"


class BucketStore:
    """A table split into hash buckets, each replaced by writing a new version folder.

    Layout: ``<path>/tf_version=<version>/bucket=<k>/part-*.parquet`` plus ``<path>/_manifest``, an
    append-only Parquet table of (bucket, batch, written_ms, version, empty). The current version of
    a bucket is its manifest row with the greatest (batch, written_ms); ``empty`` marks a version in
    which the bucket has no rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _current(self, buckets: list[int] | None = None) -> list[tuple[int, str]]:
        try:
            manifest = self.spark.read.parquet(f"{self.path}/_manifest")
        except AnalysisException:
            return []
        if buckets is not None:
            manifest = manifest.where(F.col("bucket").isin(buckets))
        latest = manifest.groupBy("bucket").agg(
            F.max_by(F.struct("version", "empty"), F.struct("batch", "written_ms")).alias("c"))
        rows = latest.collect()  # at most one row per bucket
        return [(r["bucket"], r["c"]["version"]) for r in rows if not r["c"]["empty"]]

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """Current rows of ``buckets`` (all buckets when None), with the ``bucket`` column."""
        current = self._current(buckets)
        if not current:
            return None
        paths = [f"{self.path}/{VERSION_KEY}={v}/bucket={b}" for b, v in current]
        df = self.spark.read.option("basePath", self.path).schema(self.schema).parquet(*paths)
        return df.drop(VERSION_KEY)

    def write(self, df: DataFrame, buckets: list[int], batch: int) -> None:
        """Write ``df`` (rows of exactly ``buckets``) as their new current version."""
        version = f"{batch:012d}-{uuid.uuid4().hex[:8]}"
        # One task and one file per touched bucket.
        (df.repartition(F.col("bucket")).write.mode("errorifexists")
           .partitionBy("bucket").parquet(f"{self.path}/{VERSION_KEY}={version}"))
        written = int(time.time() * 1000)
        rows = [(int(b), int(batch), written, version, not self._exists(f"{self.path}/{VERSION_KEY}={version}/bucket={b}"))
                for b in buckets]
        (self.spark.createDataFrame(rows, "bucket int, batch bigint, written_ms bigint, version string, "
                                          "empty boolean")
         .coalesce(1).write.mode("append").parquet(f"{self.path}/_manifest"))

    def _exists(self, path: str) -> bool:
        """Whether a bucket folder was written (a bucket left without rows writes none)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def merge_buckets(batch: DataFrame, store: BucketStore, batch_id: int,
                  merge: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Merge ``batch`` (with a ``bucket`` column) into ``store`` and return the buckets rewritten.

    ``merge`` turns the union of current and new rows into the stored form; it must be idempotent.
    """
    spark = batch.sparkSession
    shared_dir(spark)
    touched = sorted(r[0] for r in batch.select("bucket").distinct().collect())  # bounded by bucket count
    if not touched:
        return []
    current = store.read(touched)
    rows = batch if current is None else current.unionByName(batch)
    merged = merge(rows).checkpoint(eager=True)
    store.write(merged, touched, batch_id)
    return touched


def _stream(spark: SparkSession, source: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------------------------- ticket timeline

STAGED_SCHEMA = "objectid BIGINT, restime BIGINT, fieldname STRING, fieldvalue STRING, bucket INT"
TIMELINE_SCHEMA = ("ticket BIGINT, status_time STRING, hours DOUBLE, status STRING, group_name STRING, "
                   "assigned INT, bucket INT")
READINGS_SCHEMA = ("service STRING, city STRING, fetched_at TIMESTAMP, temperature DOUBLE, "
                   "landed_at TIMESTAMP, payload_id BIGINT, bucket INT")
HOURLY_SCHEMA = "city STRING, window_start TIMESTAMP, readings BIGINT, mean_temp DOUBLE, bucket INT"


def refresh_ticket_timeline(spark: SparkSession, source: str, target_dir: str, checkpoint: str,
                            buckets: int = DEFAULT_BUCKETS, max_files: int | None = None) -> DataFrame:
    """Process newly landed change-log files and keep the timeline under ``target_dir`` current.

    Staged changes are stored per ticket bucket as a distinct set; each batch rebuilds the timeline
    of the tickets in its buckets from that set, so the table always equals a full rebuild.
    """
    staged_store = BucketStore(spark, f"{target_dir}/staged", STAGED_SCHEMA)
    timeline_store = BucketStore(spark, f"{target_dir}/timeline", TIMELINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = (stage_changes(batch)[0].select("objectid", "restime", "fieldname", "fieldvalue")
                  .withColumn("bucket", F.pmod(F.xxhash64("objectid"), F.lit(buckets)).cast("int")))
        touched = merge_buckets(staged, staged_store, batch_id, lambda rows: rows.distinct())
        if not touched:
            return
        current = staged_store.read(touched)
        view = timeline_view(timeline_rows(current.drop("bucket"))).withColumn(
            "bucket", F.pmod(F.xxhash64("ticket"), F.lit(buckets)).cast("int"))
        timeline_store.write(view, touched, batch_id)
        log.info("timeline batch %s rewrote %d ticket buckets", batch_id, len(touched))

    _run(_stream(spark, source, "ticket_changes", max_files), handle, checkpoint)
    return read_timeline(spark, target_dir)


def read_timeline(spark: SparkSession, target_dir: str) -> DataFrame:
    df = BucketStore(spark, f"{target_dir}/timeline", TIMELINE_SCHEMA).read()
    if df is None:
        return spark.createDataFrame([], "ticket bigint, status_time string, hours double, status string, "
                                         "group_name string, assigned int")
    return df.drop("bucket")


# ---------------------------------------------------------------------------------- weather readings

def _city_bucket(buckets: int):
    return F.pmod(F.xxhash64("city"), F.lit(buckets)).cast("int")


def _latest(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("bucket", "service", "city", "fetched_at")
            .agg(F.max_by(F.struct("temperature", "landed_at", "payload_id"),
                          F.struct("landed_at", "payload_id")).alias("r"))
            .select("service", "city", "fetched_at", "r.*", "bucket"))


def _merge_readings(batch: DataFrame, store: BucketStore, batch_id: int, buckets: int) -> list[int]:
    candidates = harmonize_readings(batch).withColumn("bucket", _city_bucket(buckets))
    return merge_buckets(candidates, store, batch_id, _latest)


def refresh_weather_readings(spark: SparkSession, source: str, target_dir: str, checkpoint: str,
                             buckets: int = DEFAULT_BUCKETS, max_files: int | None = None) -> DataFrame:
    """Upsert newly landed payloads into the keyed readings table under ``target_dir``.

    A later landing of a key replaces the stored reading, an older one loses to it, and a late
    landing of an old fetch is inserted or merged: the table equals a full rebuild at every point.
    """
    store = BucketStore(spark, f"{target_dir}/readings", READINGS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _merge_readings(batch, store, batch_id, buckets)
        log.info("readings batch %s rewrote %d city buckets", batch_id, len(touched))

    _run(_stream(spark, source, "weather_payloads", max_files), handle, checkpoint)
    return read_readings(spark, target_dir)


def read_readings(spark: SparkSession, target_dir: str) -> DataFrame:
    df = BucketStore(spark, f"{target_dir}/readings", READINGS_SCHEMA).read()
    if df is None:
        return spark.createDataFrame([], "service string, city string, fetched_at timestamp, temperature double")
    return df.select("service", "city", "fetched_at", "temperature")


def hourly_means(readings: DataFrame) -> DataFrame:
    """Readings per city in UTC hour windows [h, h+1) of fetch time, both services together."""
    usable = readings.where(F.col("temperature").isNotNull())
    return (usable.groupBy("bucket", "city", F.window("fetched_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temp"))
            .select("city", F.col("w.start").alias("window_start"), "readings", "mean_temp", "bucket"))


def refresh_hourly_city_means(spark: SparkSession, source: str, target_dir: str, checkpoint: str,
                              buckets: int = DEFAULT_BUCKETS, max_files: int | None = None) -> DataFrame:
    """Keep hourly mean temperatures per city current as payloads land, late ones included.

    The keyed readings are the window state: each batch merges its payloads into them and
    recomputes the hourly windows of the touched city buckets, so a superseded reading stops
    counting and a days-late landing still updates its window.
    """
    readings_store = BucketStore(spark, f"{target_dir}/readings", READINGS_SCHEMA)
    hourly_store = BucketStore(spark, f"{target_dir}/hourly", HOURLY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _merge_readings(batch, readings_store, batch_id, buckets)
        if not touched:
            return
        hourly_store.write(hourly_means(readings_store.read(touched)), touched, batch_id)
        log.info("hourly batch %s rewrote %d city buckets", batch_id, len(touched))

    _run(_stream(spark, source, "weather_payloads", max_files), handle, checkpoint)
    df = hourly_store.read()
    if df is None:
        return spark.createDataFrame([], "city string, window_start timestamp, readings bigint, mean_temp double")
    return df.drop("bucket")


# -------------------------------------------------------------------------------- registered jobs

def _landing(data_dir: str, table: str) -> str:
    """Glob of a table's landed files: the table itself and any parts landed beside it later."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


# Version of the on-disk state layout; state written by another layout is never reused.
STATE_LAYOUT = 2


def _state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Durable state of an incremental job for one input folder: stream checkpoint and stores."""
    import hashlib

    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tableflow/{job}/layout{STATE_LAYOUT}-{tag}"


def ticket_timeline_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: bring the incrementally maintained ticket timeline up to date with the landed log."""
    state = _state_dir(spark, "ticket_timeline_incremental", data_dir)
    return refresh_ticket_timeline(spark, _landing(data_dir, "ticket_changes"), state, f"{state}/_checkpoint")


def weather_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: bring the keyed readings table up to date with the landed payloads."""
    state = _state_dir(spark, "weather_readings_stream", data_dir)
    return refresh_weather_readings(spark, _landing(data_dir, "weather_payloads"), state, f"{state}/_checkpoint")


def weather_hourly_city_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: bring the hourly per-city mean temperatures up to date with the landed payloads."""
    state = _state_dir(spark, "weather_hourly_city_stream", data_dir)
    return refresh_hourly_city_means(spark, _landing(data_dir, "weather_payloads"), state, f"{state}/_checkpoint")
