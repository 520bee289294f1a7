"""Shards by histogram sort: equal sizes, gapless slots, and no dependence on partitioning. Texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tableflow.llm.sharding import find_splitters, shard_documents, shards_table

SCHEMA = "doc_id long, text string, shard string, key int, part int"


def docs_of(spark, texts, ids=None):
    """Documents with further columns whose names the operation uses itself."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "old", 5, 6) for i, t in zip(ids, texts)], SCHEMA)


def check_shards(rows, texts, shards, slack):
    sizes = [0] * shards
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1 and (r.key, r.part) == (5, 6)
        sizes[r.shard] += r.size
    assert sorted((r.text or "") for r in rows) == sorted(t or "" for t in texts)
    for s in range(shards):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert max(sizes) - min(sizes) <= slack
    return sizes


def test_sizes_are_near_equal_with_a_hot_text_and_a_long_one(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randint(0, 60) for _ in range(2000)] + ["copy of one text"] * 1000 + [None, "", "long " * 200]
    rows = shard_documents(docs_of(spark, texts), shards=5).collect()
    check_shards(rows, texts, 5, slack=2 * 1001)
    again = shard_documents(docs_of(spark, texts).repartition(7, "text"), shards=5).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    other = shard_documents(docs_of(spark, texts), shards=5, seed=1).collect()
    assert {(r.doc_id, r.shard) for r in rows} != {(r.doc_id, r.shard) for r in other}


def test_boundaries_are_the_nearest_keys_when_nothing_is_tolerated(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(1 << 60), rng.randint(1, 500)) for _ in range(300)]
    total = sum(s for _, s in rows)
    found = find_splitters(spark.createDataFrame(rows, "key long, size long"), total, 7, 0.0)
    for i, low in enumerate(found, 1):
        target = total * i // 7
        missed = abs(sum(s for k, s in rows if k < low) - target)
        assert missed == min(abs(sum(s for k, s in rows if k < at) - target) for at, _ in rows)


@pytest.mark.parametrize("texts, ids", [([], None), (["one"], None), ([None, None], None),
                                        (["a", "b"] * 5, [None] * 10), (["same"] * 9, [4] * 9)])
def test_few_repeated_and_null_rows(spark, texts, ids):
    check_shards(shard_documents(docs_of(spark, texts, ids), shards=3).collect(), texts, 3, slack=10_000)


def test_table_has_one_row_per_document(spark, small_dir):
    got = shards_table(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    want = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"))
    assert got.select("doc_id", "size", "text_crc32").exceptAll(want).isEmpty() and got.count() == docs.count()
    assert got.agg(F.countDistinct("shard")).first()[0] == 16
