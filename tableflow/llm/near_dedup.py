"""Near duplicates of whole texts with ProbMinHash signatures.

A text is a set of five-word shingles weighted by how often they occur. Each shingle sends arrivals of a
Poisson process, whose rate is its weight, to random registers; a register remembers the shingle that
arrives first. Two texts agree on a register with a probability equal to their probability Jaccard
similarity. A shingle stops as soon as its next arrival is later than every register's first one, so most
shingles need one or two draws instead of one per register.

Registers are grouped into bands; texts that agree on a whole band are candidates, and candidates are
verified on their complete shingle sets. Exact copies are folded first, so they are compared once.

Verification ignores how often a shingle occurs. A text that repeats shingles therefore gets a second set of bands, in
which all weights are 1, so that it also meets texts that hold the same passages once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.llm.corpus import DOCUMENT_COLUMNS, cut, read_corpus, settled
from tableflow.llm.links import connected_groups, shared_entries, similar_items

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 24 bands of 6 registers: a pair at 0.8 similarity shares a band with a probability of 0.999.
BANDS, BAND_REGISTERS = 24, 6
# Texts are hashed in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 2 << 20
# Bounds on set sizes are whole numbers; this keeps those that floating point puts just below.
ROUNDING = 1e-6

_MULTIPLIER = 0x9E3779B97F4A7C15
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs of bytes that are not ASCII white space) and each one's text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    word = ~_WHITE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # Polynomial hash: terms of letter and place in the word, summed over each word.
    begin = np.zeros(len(data), np.int64)
    begin[starts] = starts
    place = (np.arange(len(data)) - np.maximum.accumulate(begin)).astype(np.uint64)
    terms = np.where(word, mix(_LETTERS[data] + place * np.uint64(_MULTIPLIER)), np.uint64(0))
    sums = np.add.reduceat(terms, starts)
    return mix(sums + (ends - starts).astype(np.uint64)), np.searchsorted(ends_of_texts, starts, "right")


def shingles(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash, count; sorted by text and hash.

    A text of fewer than ``size`` words has one shingle of all its words, and one without words has none.
    """
    words, owner = word_hashes(texts)
    padded = np.concatenate((words, np.zeros(size - 1, np.uint64)))
    owners = np.concatenate((owner, np.full(size - 1, -1)))
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = owners[k:k + len(words)] == owner
        total = total * np.uint64(_MULTIPLIER) + np.where(inside, padded[k:k + len(words)], np.uint64(0))
    complete = owners[size - 1:] == owner
    first = np.concatenate(([True], owner[1:] != owner[:-1]))[:len(words)]
    keep = complete | first
    owner, hashes = owner[keep], mix(total[keep])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))[:len(owner)]
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(owner)))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text: the hash of the shingle that reached each register first."""
    first = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, np.uint64)
    time, state = np.zeros(len(hashes)), hashes
    while len(owner):
        state = mix(state + np.uint64(_MULTIPLIER))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights
        slot = owner * registers + (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = hashes[won]
        active, place = np.unique(owner, return_inverse=True)
        latest = first.reshape(n_texts, registers)[active].max(axis=1)
        on = time < latest[place]
        owner, hashes, weights, time, state = owner[on], hashes[on], weights[on], time[on], state[on]
    return winner.reshape(n_texts, registers)


def band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """One key per text and band from signatures with one row per text."""
    parts = registers.reshape(len(registers), bands, registers.shape[1] // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(_MULTIPLIER) + parts[:, :, k])
    return keys.view(np.int64)


def sketch(docs: DataFrame, bands: int = BANDS, rows: int = BAND_REGISTERS) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``bands`` (keys) and ``shingles`` (packed sorted 32-bit hashes)."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[bytes]]]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append((text or "").encode())
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield ids, texts
                    ids, texts, held = [], [], 0
        if ids:
            yield ids, texts

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in blocks(batches):
            owner, hashes, weights = shingles(texts)
            keys = list(band_keys(signatures(owner, hashes, weights, len(texts), bands * rows), bands))
            repeating = np.unique(owner[weights > 1])
            again = np.isin(owner, repeating)
            once = signatures(np.searchsorted(repeating, owner[again]), hashes[again], np.ones(again.sum()), len(repeating), bands * rows)
            for text, more in zip(repeating, band_keys(once, bands)):
                keys[text] = np.union1d(keys[text], more)
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            short = (hashes >> np.uint64(32)).astype("<u4")  # keeps the sorted order
            yield pd.DataFrame({
                "doc_id": ids, "digest": [hashlib.blake2b(t, digest_size=16).digest() for t in texts],
                "bands": [k if a < b else [] for k, a, b in zip(keys, bounds, bounds[1:])],
                "shingles": [short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]})

    return docs.mapInPandas(run, "doc_id long, digest binary, bands array<long>, shingles binary")


def similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two packed shingle sets."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    shared = len(np.intersect1d(x, y))
    return shared / max(len(np.union1d(x, y)), 1)


def unsettled_pairs(sharing: DataFrame, groups: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that may still be similar, out of the bands that hold several groups.

    Comparing each band's members with its hub settles families of near copies. What is left are texts that
    share a band and are mostly unlike, too many to compare in pairs. Sort each set by how rare its shingles are.
    At the first shingle that two sets share, enough of both must still follow to reach the overlap that
    ``min_similarity`` asks for. This loses no pair, and a passage that many texts share is common, so it seldom
    comes that early.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [np.unique(np.frombuffer(packed, "<u4")).astype(np.int64) for packed in batch["shingles"]]
            sizes = np.array([len(x) for x in tokens])
            yield pd.DataFrame({"item": np.repeat(batch["item"].to_numpy(), sizes), "root": np.repeat(batch["root"].to_numpy(), sizes),
                                "size": np.repeat(sizes, sizes), "token": np.concatenate(tokens)})

    placed = sharing.select("item", "key").join(groups, "item", "left").withColumn("root", F.coalesce("root", "item"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_items = placed.join(mixed.select("key"), "key", "left_semi").select("item", "root").distinct()
    tokens = cut(open_items.join(sets.dropDuplicates(["item"]), "item").select("item", "root", "shingles").mapInPandas(
        unpack, "item long, root long, size long, token long"))
    spread = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), (F.min("root") < F.max("root")).alias("spans"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("n", "token"))
    # "after" counts a shingle and those behind it. The overlap is at least share * (size of x + size of y).
    share = min_similarity / (1 + min_similarity)
    early = cut(tokens.join(spread, "token").withColumn("after", F.col("size") - rank + 1)
                .where(F.col("spans") & (F.col("after") >= min_similarity * F.col("size") - ROUNDING))
                .select("item", "root", "size", "token", "after"))
    # x is the smaller set of a pair, which needs fewer of its shingles.
    x, y = early.where(F.col("after") >= 2 * share * F.col("size") - ROUNDING).alias("x"), early.alias("y")
    enough = F.least("x.after", "y.after") >= share * (F.col("x.size") + F.col("y.size")) - ROUNDING
    ordered = F.struct("x.size", "x.item") < F.struct("y.size", "y.item")
    return (x.join(y, F.expr("x.token = y.token AND x.root != y.root") & ordered & enough)
            .select(F.col("x.item").alias("a"), F.col("y.item").alias("b")).distinct())


@settled
def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest id of its group of near duplicates, one row per id.

    Texts are linked when their sets of five-word shingles have a Jaccard similarity of ``min_similarity`` or
    more; groups are the connected sets of linked texts. Equal texts are always in one group, the empty and
    null ones too. A text of fewer than five words is one shingle. Rows with a null id are left out, as they
    cannot be named; of rows that repeat an id, all texts count and the id joins the smallest of their groups.
    An empty table gives an empty result. Other columns are ignored.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = cut(sketch(named.where("doc_id IS NOT NULL")))
    copies = cut(sketches.groupBy("digest").agg(F.min("doc_id").alias("item"), F.first("bands").alias("bands")))
    entries = copies.select("item", F.explode("bands").alias("key")).distinct()
    # Only items that share a band with another one are ever compared; the others' sets stay where they are.
    sharing = cut(shared_entries(entries))
    sets = cut(sketches.select(F.col("doc_id").alias("item"), "shingles").join(
        sharing.select("item").distinct().hint("merge"), "item", "left_semi"))

    def verify(pairs: DataFrame) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                close = [similarity(x, y) >= min_similarity for x, y in zip(batch["x"], batch["y"])]
                yield batch.loc[close, ["a", "b"]]

        return (pairs.join(sets.select(F.col("item").alias("a"), F.col("shingles").alias("x")), "a")
                .join(sets.select(F.col("item").alias("b"), F.col("shingles").alias("y")), "b")
                .mapInPandas(run, "a long, b long").distinct())

    groups = connected_groups(similar_items(sharing, verify, passes=1))
    missed = verify(cut(unsettled_pairs(sharing, groups, sets, min_similarity)))
    groups = connected_groups(groups.select(F.col("item").alias("a"), F.col("root").alias("b")).unionAll(missed))
    of_copies = copies.select("digest", "item").join(groups, "item", "left").select(
        "digest", F.coalesce("root", "item").alias("group_id"))
    return (sketches.select("doc_id", "digest").join(of_copies, "digest")
            .groupBy("doc_id").agg(F.min("group_id").alias("group_id")))


def near_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates(read_corpus(spark, data_dir))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Rows with a null id belong to no group and all stay. Of rows that repeat the id that stays, one is kept, the one
    with the smallest text.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    stays = near_duplicates(docs).where("doc_id = group_id").select("doc_id")
    kept = docs.join(stays, "doc_id", "left_semi")
    # Only rows of repeated ids are gathered by id; the texts of all others stay where they are.
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id")
    one_each = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
                .agg(F.min(F.struct(*DOCUMENT_COLUMNS[1:])).alias("row")).select("doc_id", "row.*"))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(one_each).unionByName(docs.where("doc_id IS NULL"))
