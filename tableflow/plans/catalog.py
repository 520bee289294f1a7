"""Catalogue loads: seed plus filtered append, quarantine of malformed rows, and keyed merge."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.numbers import integer_text_to_int
from tableflow.functions.times import load_time
from tableflow.operators.clean import first_failure
from tableflow.operators.ordered import ordered_scan
from tableflow.sources.sinks import cast_to_schema, write_table
from tableflow.sources.tables import read_table, run_dir
from tableflow.sources.targets import Target, load

CATALOG_DDL = "id INT, category_id INT, rate INT, title STRING, author STRING, dt TIMESTAMP"
MERGED_DDL = "id INT, category_id INT, rate INT, title STRING, author STRING, landed_at TIMESTAMP"
INCOMING_COLUMNS = ["id", "category_id", "rate", "title", "author", "landed_at"]

# Seed rows of the catalogue table: (id, category_id, rate, title, author).
SEED_ROWS = [
    (1, 3, 5, "intro", "Vala Kor"),
    (2, 4, 5, "guide", "Tenmi Ros"),
    (3, 5, 5, "guide", "Tenmi Ros"),
]
DEFAULT_LOAD_TIME = datetime(2024, 12, 31, tzinfo=timezone.utc)


def _incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_incoming")


def typed_incoming(incoming: DataFrame) -> DataFrame:
    """Landed rows with id, category and rate converted to int (malformed text gives null)."""
    return incoming.withColumns({c: integer_text_to_int(c) for c in ("id", "category_id", "rate")})


def catalog_seed_append(spark: SparkSession, data_dir: str, at: datetime = DEFAULT_LOAD_TIME,
                        title: str = "news") -> DataFrame:
    """Job: overwrite the catalogue with the seed rows, then append landed rows whose title is
    exactly ``title``; every row is stamped with one load time ``at``, columns cast to the declared types."""
    target = f"{run_dir(spark, 'catalog_seed_append')}/catalog"
    stamp = load_time(at or datetime.now(timezone.utc))  # one time for both writes
    seed = spark.createDataFrame(SEED_ROWS, "id INT, category_id INT, rate INT, title STRING, author STRING")
    write_table(cast_to_schema(seed.withColumn("dt", stamp), CATALOG_DDL), target, "overwrite")
    appended = (typed_incoming(_incoming(spark, data_dir)).where(F.col("title") == title)
                .withColumn("dt", stamp))
    return write_table(cast_to_schema(appended, CATALOG_DDL), target, "append")


def catalog_incoming_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: quarantine landed rows whose id, category or rate is not a valid integer."""
    raw = _incoming(spark, data_dir)
    checks = [
        ("id", integer_text_to_int("id").isNull()),
        ("category_id", F.col("category_id").isNotNull() & integer_text_to_int("category_id").isNull()),
        ("rate", F.col("rate").isNotNull() & integer_text_to_int("rate").isNull()),
    ]
    rejects = raw.withColumn("reason", first_failure(checks)).where(F.col("reason").isNotNull())
    return write_table(rejects, f"{run_dir(spark, 'catalog_incoming_rejects')}/catalog_quarantine")


def accepted_incoming(incoming: DataFrame) -> DataFrame:
    """Landed rows that pass the integer checks, converted to their declared types."""
    ok = (integer_text_to_int("id").isNotNull()
          & (F.col("category_id").isNull() | integer_text_to_int("category_id").isNotNull())
          & (F.col("rate").isNull() | integer_text_to_int("rate").isNotNull()))
    return typed_incoming(incoming.where(ok)).select(*INCOMING_COLUMNS)


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per id: the latest landing wins; ties on landing time go to the greatest
    (rate, category_id, title, author), nulls lowest. Order- and batch-independent."""
    rank = F.struct("landed_at", "rate", "category_id", "title", "author")
    return (rows.groupBy("id").agg(F.max_by(F.struct(*INCOMING_COLUMNS[1:]), rank).alias("r"))
            .select("id", "r.*"))


def merge_into(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Keyed merge of a batch of accepted rows into the existing table (idempotent)."""
    rows = incoming if existing is None else existing.unionByName(incoming)
    return merge_latest(rows)


def catalog_upsert_latest(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Job: merge accepted landed rows into the target's catalogue table keyed by id, latest landing winning.

    The table's own rows take part with their landing times, so loading an old extract again changes nothing.
    """
    job = "catalog_upsert_latest"
    existing = target.read(job) if target and target.exists(job) else None
    merged = merge_into(existing, accepted_incoming(_incoming(spark, data_dir)))
    return load(cast_to_schema(merged, MERGED_DDL), job, target)


def catalog_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, rated items and mean rating per category of the merged catalogue."""
    merged = merge_into(None, accepted_incoming(_incoming(spark, data_dir)))
    return merged.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("items"), F.count("rate").alias("rated"),
        F.avg("rate").alias("mean_rate"))


HISTORY_VALUES = ["category_id", "rate", "title", "author"]


def versions(states: DataFrame) -> DataFrame:
    """Versions of each id from its states (one per id and ``landed_at``): runs of equal values and their time span."""
    seconds = states.withColumns({"_at": F.unix_micros("landed_at"), "_values": F.struct(*HISTORY_VALUES)})
    scanned = ordered_scan(seconds, ["_at"], ["id"], prevs={"_before": "_values"}, is_first="_first", non_null_keys=True)
    begins = scanned.where(F.col("_first") | ~F.col("_before").eqNullSafe(F.col("_values"))).drop("_first", "_before", "_values")
    numbered = ordered_scan(begins, ["_at"], ["id"], ordinal="version", nexts={"valid_to": "landed_at"}, non_null_keys=True)
    return numbered.select("id", F.col("version").cast("int").alias("version"), *HISTORY_VALUES,
                           F.col("landed_at").alias("valid_from"), "valid_to")


def catalog_history(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Job: every version of each catalogue item with the time span in which it was valid.

    With ``target``, all landed states are kept there and new ones merged in, so that a row that arrives late takes its
    place in the past, whatever the order of loads.
    """
    job, kept = "catalog_history", "catalog_states"
    landed = accepted_incoming(_incoming(spark, data_dir))
    if target and target.exists(kept):
        landed = landed.unionByName(target.read(kept))
    rank = F.struct("rate", "category_id", "title", "author")
    states = (landed.groupBy("id", "landed_at").agg(F.max(rank).alias("r")).select("id", "r.*", "landed_at"))
    states = load(states, kept, target)
    return load(versions(states), job, target)
