"""Exact k-means that skips most distance computations with bounds taken from the centroids' history.

A vector remembers its distances to all centroids from the round in which they were last computed. Since then a
centroid has moved by some total displacement, and by the triangle inequality the distance has changed by no more than its
length. That is the norm of the summed moves, not the sum of their norms, so a centroid that moves to and fro loosens the bounds
little. The history of all centroids is kept for this (rounds x clusters x dimensions numbers). Where the
bounds show that the assigned centroid is still the nearest, nothing is computed; all other vectors are compared with every centroid
exactly. Numbers are integers, so results do not depend on how rows are distributed.

Each round reads what the round before it stored on the executors' disks. Rounds depend on each other row by row, without a shuffle, so
an executor that is lost costs the replay of its own rows. Per round one row per cluster reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.corpus import cut, read_corpus
from tableflow.llm.vectors import integer_vectors, matrix

# Share by which bounds are widened against rounding of square roots.
ROUNDING = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector (rows) to every centroid (columns)."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def still_nearest(cluster: np.ndarray, distances: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Where the bounds prove that ``cluster`` is nearer than all others, ties excluded.

    ``distances`` are those of the last exact comparison; ``moved`` is how far each centroid has come from where it was then.
    """
    rows = np.arange(len(cluster))
    farthest = (distances + moved)[rows, cluster]
    least = distances - moved
    least[rows, cluster] = np.inf
    return farthest * (1 + ROUNDING) < least.min(axis=1) * (1 - ROUNDING)


def assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with each vector's nearest centroid among ``history[-1]``; ties go to the smaller number.

    Columns: ``id``, ``vector``, ``cluster``, ``seen`` (round of the last exact comparison) and ``distances`` (found then).
    """
    now, width = len(history) - 1, history.shape[2]
    moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=2, dtype=np.float64))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), width)
            if now:
                cluster, seen = (batch.column(i).to_numpy().copy() for i in (2, 3))
                distances = matrix(batch.column(4), history.shape[1]).copy()
                open_rows = np.flatnonzero(~still_nearest(cluster, distances, moved[seen]))
            else:
                cluster, seen = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int32)
                distances, open_rows = np.empty((len(vectors), history.shape[1])), np.arange(len(vectors))
            exact = squared_distances(vectors[open_rows], history[-1])
            cluster[open_rows], seen[open_rows], distances[open_rows] = exact.argmin(axis=1), now, np.sqrt(exact)
            lists = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * history.shape[1], distances.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cluster), pa.array(seen), lists],
                                             ["id", "vector", "cluster", "seen", "distances"])

    return state.mapInArrow(update, "id long, vector array<long>, cluster int, seen int, distances array<double>")


def with_distance(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and the exact squared ``distance`` to its centroid."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch.column(2).to_numpy()]
            distance = ((matrix(batch.column(1), centroids.shape[1]) - own) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(distance)], ["id", "cluster", "distance"])

    return state.mapInArrow(measure, "id long, cluster int, distance long")


def cluster_vectors(df: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and squared ``distance`` of every vector after ``rounds`` updates, and the centroids.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors with the smallest seeded hash of
    their id; an empty cluster keeps its centroid. Rows whose vector is null, has another length than ``dimensions``, or
    holds null, non-finite or huge components (see :func:`integer_vectors`) are left out. Repeated and null ids keep their
    rows; null ids are the last to become a centroid. With fewer vectors than clusters there are as many clusters as vectors; an empty table gives
    an empty result. Other columns are ignored.
    """
    vectors = cut(integer_vectors(df, vector_col, dimensions, scale).select(F.col(id_col).cast("long").alias("id"), "vector"))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(place.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    history = np.array([[r.vector for r in first]], np.int64).reshape(1, len(first), dimensions)
    if not first:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), history[0]
    state = assign(vectors, history).persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds):
        sums = [F.sum(F.col("vector")[d]).alias(f"s{d}") for d in range(dimensions)]
        centroids = history[-1].copy()
        for r in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
            centroids[r.cluster] = [r[f"s{d}"] // r.n for d in range(dimensions)]
        history, last = np.concatenate([history, centroids[None]]), state
        state = assign(last, history).persist(StorageLevel.DISK_ONLY)
        state.count()
        last.unpersist()
    found = cut(with_distance(state, history[-1]))
    state.unpersist()
    return found, history[-1]


def clusters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding with its distance, the sums of distances, and a digest of the centroid."""
    found, centroids = cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, inertia.get(c, 0), hashlib.sha256(",".join(map(str, v)).encode()).hexdigest()) for c, v in enumerate(centroids.tolist())]
    by_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.join(F.broadcast(by_cluster), "cluster").select(  # a row per cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia",
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid_sha256")
