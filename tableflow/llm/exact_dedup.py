"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are split by successive runs of bytes (the digits). After each pass a group holds the texts that
agree on all bytes read so far. A group with a single row is finished, and so is one whose texts have
ended. Only the rest goes to the next pass, with the bytes already compared cut off. Equality is
decided by the bytes themselves; no digest is involved.

Digits grow eightfold per pass, so a text of n bytes needs about log8(n / 64) passes, and most texts
leave after the first. A group is summarised by a partial-then-final aggregate (count, largest id), so a
group holding a third of the corpus costs one row per map task; its rows are then joined to that
one summary row, a join whose skewed partitions Spark splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.corpus import cut, read_corpus

FIRST_DIGIT_BYTES = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     first_digit: int = FIRST_DIGIT_BYTES, growth: int = 8, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the columns named in ``carry``.

    Rows with byte-for-byte equal texts form a group and the row with the largest id stays
    (``keep_id``). A null text counts as empty. When rows repeat an id, each row counts towards the group
    and each row bearing the largest id is marked kept. A null id is smaller than any other; a group with
    only null ids keeps all its rows. An empty table gives an empty result. Other columns are ignored.
    """
    # The row number only tells groups apart; it comes from the scan, which replays identically.
    rest = docs.select(F.col(id_col).alias("doc_id"), F.lit(0).cast("long").alias("grp"),
                       F.monotonically_increasing_id().alias("row"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("rest"), *carry)
    width, finished = first_digit, []
    while True:
        digit = F.expr(f"substring(rest, 1, {width})")
        keyed = rest.withColumn("digit", digit)
        groups = keyed.groupBy("grp", "digit").agg(
            F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"), F.max("row").alias("next_grp"))
        done = (F.col("group_size") == 1) | (F.octet_length("digit") < width)
        step = cut(keyed.join(groups, ["grp", "digit"]).select(
            "doc_id", "keep_id", "group_size", "row", done.alias("done"), F.col("next_grp").alias("grp"),
            F.when(~done, F.expr(f"substring(rest, {width + 1})")).alias("rest"), *carry))
        finished.append(step.where("done").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *carry))
        rest = step.where(~F.col("done")).select("doc_id", "grp", "row", "rest", *carry)
        if rest.isEmpty():
            return reduce(DataFrame.unionAll, finished)
        width *= growth


def exact_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, with the SHA-256 of each text for outside reference."""
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    found = exact_duplicates(read_corpus(spark, data_dir).withColumn("text_sha256", digest), carry=("text_sha256",))
    return found.withColumn("text_sha256", F.lower(F.hex("text_sha256")))
