"""Shards of nearly equal byte size by histogram sort.

Every document gets a pseudo-random key. The shards are consecutive ranges of keys, and what has to be found are
the boundaries at which the bytes below them are the wanted share of all bytes. Each pass counts the exact bytes
between evenly spaced candidate boundaries (the probes) in all partitions at once. A boundary that comes close
enough to its target is settled; the others get new probes between their two nearest ones in the next pass. Only then
are the documents exchanged, once, straight to their place.

The passes read a small table of keys and sizes. What reaches the driver is one row per probe, at most 4,096 for each
boundary that is still open. Copies of a text get different keys, so a text that makes up a third of the corpus is
spread like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.llm.corpus import cut, read_corpus

# Keys have 60 bits; a pass resolves 12 more of them, so there are 5 passes at most.
KEY_BITS, PROBE_BITS = 60, 12
# A part of a shard that one task orders holds about this many bytes.
PART_BYTES = 64 << 20


@dataclass
class Splitter:
    """A boundary being searched: ``below`` bytes lie below key ``low``, and the target at or after it."""

    target: int
    low: int = 0
    below: int = 0
    settled: bool = False


def document_key(id_col: str, text_col: str, seed: int) -> Column:
    """Pseudo-random place of a row, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - KEY_BITS)


def find_splitters(sizes: DataFrame, total: int, shards: int, tolerance: float) -> list[int]:
    """Smallest keys of all shards but the first; ``sizes`` has ``key`` and ``size``, which add up to ``total``.

    A boundary is settled when the bytes below it miss the target by at most ``tolerance`` of a shard. Where documents
    are too large for that, it ends at the nearer of the two keys around the target.
    """
    splitters = [Splitter(total * i // shards) for i in range(1, shards)]
    for shift in range(KEY_BITS - PROBE_BITS, -1, -PROBE_BITS):
        searched = [s for s in splitters if not s.settled]
        if not searched:
            break
        # The first pass counts everything, later ones only what lies between the two probes around a target.
        near = F.shiftright("key", shift + PROBE_BITS).isin(sorted({s.low >> shift + PROBE_BITS for s in searched}))
        counts: dict[int, list[tuple[int, int]]] = {}
        for r in sizes.where(near).groupBy(F.shiftright("key", shift).alias("probe")).agg(F.sum("size").alias("bytes")).collect():
            counts.setdefault(r.probe >> PROBE_BITS, []).append((r.probe, r.bytes))
        for s in searched:
            for probe, size in sorted(counts.get(s.low >> shift + PROBE_BITS, [])):
                s.low = probe << shift
                if s.below + size >= s.target:
                    before, after = s.target - s.below, s.below + size - s.target
                    s.settled = min(before, after) * shards <= tolerance * total or not shift
                    if s.settled and after < before:
                        s.low = probe + 1 << shift
                    break
                s.below += size
    return [s.low for s in splitters]


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, seed: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``size``, ``shard`` (from 0) and ``slot``, the row's gapless place there.

    A row's size is that of its text in UTF-8 plus one byte; a null text counts as empty. Shards differ by no more
    than ``tolerance`` of their size and the documents at their boundaries. The same rows and seed give the same
    shards, however they are partitioned. Rows equal in id and text, null ones included, share a key and so lie next
    to each other in one shard. An empty table gives an empty result. Input columns named like an added one are replaced.
    """
    key, size = document_key(id_col, text_col, seed), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    sizes = cut(docs.select(key.alias("key"), size.alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    splitters = find_splitters(sizes, total, shards, tolerance)
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters), F.lit(0))
    # Shards are ordered in parts, so that no task holds a whole one; the rows of the parts before give a part's first slot.
    part = F.shiftright("key", KEY_BITS - max(PROBE_BITS, (total // PART_BYTES).bit_length()))
    counts = sizes.groupBy(shard.alias("shard"), part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut(counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))

    # Input columns travel under numbered names that cannot clash with the added ones.
    kept = {f"c{i}": c for i, c in enumerate(docs.columns) if c not in ("size", "shard", "slot")}
    rows = docs.select(*[F.col(c).alias(n) for n, c in kept.items()], size.alias("size"), key.alias("key"))
    ranked = rows.withColumns({"shard": shard, "part": part}).withColumn(
        "rank", F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")))
    return ranked.join(starts, ["shard", "part"]).select(
        *[F.col(n).alias(c) for n, c in kept.items()], "size", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))


def shards_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of nearly equal bytes, with a checksum of its text."""
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return shard_documents(read_corpus(spark, data_dir).select("doc_id", "text", checksum.alias("text_crc32"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
