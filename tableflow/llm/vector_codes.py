"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are cut into parts, and every part position has its own codebook, fitted in rounds: assign all parts to
their nearest entries, then move each entry to the mean of its parts. All numbers are integers, so results do
not depend on how rows are distributed.

Distances are computed along a trie over the distinct parts in lexicographic order. A node stands for the first
dimensions of a part and holds the distance to every entry summed over them, which all parts below it share. The walk
goes depth first, so memory holds one path and its siblings. Leaves take the nearest entry and add their weighted
components to its sum. Spark counts the distinct parts once, sorts them so that neighbours share long prefixes,
and adds up the sums of all tasks; per round, one row per entry reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tableflow.llm.corpus import cut, read_corpus
from tableflow.llm.vectors import integer_vectors, matrix

# Below a node with no more leaves than this, finishing them together costs less than descending further.
FEW_LEAVES = 32


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equally near ones) and squared distance of distinct parts in lexicographic order."""
    entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    stack = [(0, len(parts), 0, np.zeros(len(book), np.int64))] if len(parts) else []
    while stack:
        start, end, depth, above = stack.pop()
        values = parts[start:end, depth]
        first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        leaves = np.diff(np.append(first, end - start))
        sums = above + (values[first, None] - book[:, depth]) ** 2  # one row per child
        few = leaves <= FEW_LEAVES
        rows = start + np.flatnonzero(np.repeat(few, leaves))
        if len(rows):
            total = np.repeat(sums[few], leaves[few], axis=0)
            for d in range(depth + 1, parts.shape[1]):
                total += (parts[rows, d, None] - book[:, d]) ** 2
            entry[rows], distance[rows] = total.argmin(axis=1), total.min(axis=1)
        stack += [(start + first[c], start + first[c] + leaves[c], depth + 1, sums[c]) for c in np.flatnonzero(~few)[::-1]]
    return entry, distance


def distinct_parts(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """``position``, ``part`` and its ``weight`` (how many vectors have it), sorted so that neighbours share prefixes."""
    pieces = F.array(*[F.slice("vector", i * width + 1, width) for i in range(parts)])
    counted = vectors.select(F.posexplode(pieces).alias("position", "part")).groupBy("position", "part").agg(
        F.count(F.lit(1)).alias("weight"))
    return counted.repartitionByRange("position", "part").sortWithinPartitions("position", "part")


def entry_sums(counted: DataFrame, books: np.ndarray) -> DataFrame:
    """``position``, ``entry``, ``weight`` and ``sums`` (by component) of the parts nearest to each entry, per batch."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, weights = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            values, found = matrix(batch.column(1), books.shape[2]), []
            for p in np.unique(positions):
                own = np.flatnonzero(positions == p)
                own = own[np.lexsort(values[own].T[::-1])]  # a batch may span several sorted files
                entry, _ = nearest_entries(values[own], books[p])
                for e in np.unique(entry):
                    w = weights[own[entry == e]]
                    found.append((int(p), int(e), int(w.sum()), (w[:, None] * values[own[entry == e]]).sum(axis=0).tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*found), (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))], ["position", "entry", "weight", "sums"])

    return counted.mapInArrow(walk, "position int, entry int, weight long, sums array<long>")


def fit_codebooks(vectors: DataFrame, dimensions: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Entries by part position, entry and component; they start as the parts of the vectors with the smallest ids."""
    width = dimensions // parts
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    counted = cut(distinct_parts(vectors, parts, width))
    for _ in range(rounds if len(first) else 0):
        sums = [F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(width)]
        for r in entry_sums(counted, books).groupBy("position", "entry").agg(F.sum("weight").alias("weight"), *sums).collect():
            books[r.position, r.entry] = [r[f"s{d}"] // r.weight for d in range(width)]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` (``id``, ``label``, ``vector``) with ``code`` and ``error`` in place of the vector."""
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(2), parts * width)
            codes, error = np.empty((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
            for p in range(parts):
                distinct, at = np.unique(values[:, p * width:(p + 1) * width], axis=0, return_inverse=True)
                entry, distance = nearest_entries(distinct, books[p])
                codes[:, p], error = entry[at], error + distance[at]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                              pa.array(error)], ["id", "label", "code", "error"])

    schema = StructType([vectors.schema["id"], vectors.schema["label"]]).add("code", StringType()).add("error", LongType())
    return vectors.mapInArrow(encode, schema)


def compress_vectors(df: DataFrame, dimensions: int = 64, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``id``, ``label``, ``code`` (two hex digits per part) and ``error`` (squared distance) of every vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. Rows whose vector is null, has another length than ``dimensions``,
    or holds null, non-finite or huge components (see :func:`integer_vectors`) are left out. Repeated
    and null ids keep their rows; null ids come last when the first entries are chosen. With fewer vectors than entries
    there are as many entries as vectors; an empty table gives an empty result. Other columns are ignored.
    """
    if dimensions % parts or entries > 256:
        raise ValueError("parts must divide the dimensions, and a part has at most 256 entries")
    vectors = cut(integer_vectors(df, vector_col, dimensions, scale).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), "vector"))
    books = fit_codebooks(vectors, dimensions, parts, entries, rounds)
    return encode_vectors(vectors, books), books


def vector_codes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings in 8 bytes each, with the error of each vector and of its label."""
    coded, books = compress_vectors(read_corpus(spark, data_dir, "embeddings"))
    coded = cut(coded)
    by_label = cut(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
