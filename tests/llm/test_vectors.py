"""Vector codes and clusters against plain loops over all vectors. All vectors are made up."""

import hashlib
import random

import numpy as np
import pytest

from tableflow.llm import clustering, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def made_up(n: int, seed: int = 0, dimensions: int = 64):
    """Vectors around a few centres, some of them copies, and rows that must be left out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dimensions)).astype(np.float32)
    rows = [(i, (centres[i % 5] + rng.normal(size=dimensions) * 0.4).astype(np.float32).tolist(), i % 3 or None, "x") for i in range(n)]
    rows += [(n + i, rows[i % 7][1], 9, "copy") for i in range(n // 3)]
    good = list(rows)
    bad = rows[0][1]
    rows += [(9001, None, 1, "x"), (9002, [*bad[1:], None], 1, "x"), (9003, [*bad[1:], float("nan")], 1, "x"),
             (9004, [*bad[1:], float("-inf")], 1, "x"), (9005, [], 1, "x"), (9006, bad[1:], 1, "x")]
    random.Random(seed).shuffle(rows)
    return rows, good


def integers(rows, scale):
    return np.array([np.floor(np.array(v, np.float64) * scale) for _, v, *_ in rows], np.int64)


def nearest(points, centres):
    d = np.array([[((p - c) ** 2).sum() for c in centres] for p in points])
    return d.argmin(axis=1), d.min(axis=1)


def moved(points, at, centres):
    return np.array([points[at == c].sum(axis=0) // (at == c).sum() if (at == c).any() else old for c, old in enumerate(centres)])


@pytest.mark.parametrize("levels", [2, 5, 1000])
def test_trie_finds_the_nearest_entries(levels):
    rng = np.random.default_rng(levels)
    parts = np.unique(rng.integers(-levels, levels, size=(800, 8)), axis=0)
    book = np.concatenate([parts[::90], parts[:1]])  # the last entry repeats the first, so there are ties
    entry, distance = vector_codes.nearest_entries(parts, book)
    want = nearest(parts, book)
    assert (entry == want[0]).all() and (distance == want[1]).all()


def test_codes_match_a_plain_loop(spark):
    rows, good = made_up(150)
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    vectors = integers(good, 4096).reshape(-1, 8, 8)
    codes, errors = np.empty((len(good), 8), int), np.zeros(len(good), int)
    for p in range(8):
        centres = vectors[:16, p]
        for _ in range(6):
            centres = moved(vectors[:, p], nearest(vectors[:, p], centres)[0], centres)
        codes[:, p], error = nearest(vectors[:, p], centres)
        errors += error
        assert (books[p] == centres).all()
    want = {r[0]: ("".join(f"{c:02x}" for c in code), int(e), r[2]) for r, code, e in zip(good, codes, errors)}
    assert {r.id: (r.code, r.error, r.label) for r in coded.collect()} == want


def test_clusters_match_a_plain_loop(spark):
    rows, good = made_up(200, seed=4)
    found, centroids = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    points = integers(good, 1024)
    order = sorted(range(len(good)), key=lambda i: hashlib.sha256(f"3:{good[i][0]}".encode()).hexdigest())
    centres = points[order[:8]]
    for _ in range(10):
        centres = moved(points, nearest(points, centres)[0], centres)
    cluster, distance = nearest(points, centres)
    assert (centroids == centres).all()
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == {
        r[0]: (int(c), int(d)) for r, c, d in zip(good, cluster, distance)}


def test_bounds_never_keep_a_farther_centroid_and_do_save_work():
    rng = np.random.default_rng(7)
    points, centres = rng.integers(-500, 500, size=(400, 16)), rng.integers(-500, 500, size=(6, 16))
    exact = clustering.squared_distances(points, centres)
    cluster, kept = exact.argmin(axis=1), 0
    for step in (0, 5, 40, 300):
        now = centres + rng.integers(-step, step + 1, size=centres.shape)
        far = np.sqrt(((now - centres) ** 2).sum(axis=1))
        sure = clustering.still_nearest(cluster, np.sqrt(exact), np.broadcast_to(far, exact.shape))
        assert (clustering.squared_distances(points, now).argmin(axis=1)[sure] == cluster[sure]).all()
        kept += sure.sum()
    assert kept > 400


@pytest.mark.parametrize("ids", [[], [None], [3, 3, 3], [None, 2, 2, None]])
def test_few_repeated_and_null_vectors(spark, ids):
    rows = [(i, [float(n)] * 64, None, "x") for n, i in enumerate(ids)]
    df = spark.createDataFrame(rows, SCHEMA)
    coded, _ = vector_codes.compress_vectors(df)
    clustered, _ = clustering.cluster_vectors(df)
    for got, zero in ((coded, "error"), (clustered, "distance")):
        assert sorted((r.id or 0, r[zero]) for r in got.collect()) == sorted((i or 0, 0) for i in ids)


def test_tables_add_up(spark, small_dir):
    codes = vector_codes.vector_codes_table(spark, small_dir).collect()
    clusters = clustering.clusters_table(spark, small_dir).collect()
    n = spark.read.parquet(f"{small_dir}/embeddings.parquet").where("embedding is not null").count()
    assert len(codes) == len(clusters) == n
    assert {r.inertia for r in clusters} == {sum(r.distance for r in clusters)}
    for r in clusters:
        assert r.cluster_inertia == sum(x.distance for x in clusters if x.cluster == r.cluster)
    assert sum({r.label_error for r in codes}) == sum(r.error for r in codes)
