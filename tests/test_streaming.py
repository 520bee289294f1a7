"""Incremental jobs: landing the tables in parts, over several runs, converges to the batch result."""

import os

from pyspark.sql import functions as F

import compare
from tableflow.plans import tickets_sql, weather_sql
from tableflow.sources.tables import read_table
from tableflow.streaming import refresh


def _land_in_parts(df, order_col, land_dir, parts=3):
    """Write ``df`` as ``parts`` files in order of ``order_col`` (earliest first), one run each."""
    sec = df.withColumn("_o", F.unix_seconds(order_col))
    cuts = sec.approxQuantile("_o", [i / parts for i in range(1, parts)], 0.001)
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = sec
        if bounds[i] is not None:
            part = part.where(F.col("_o") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_o") < bounds[i + 1])
        part.drop("_o").coalesce(1).write.parquet(os.path.join(land_dir, f"part{i}"))
        yield i


def test_timeline_incremental_equals_batch(spark, small_dir, tmp_path):
    land, state = str(tmp_path / "land"), str(tmp_path / "state")
    raw = read_table(spark, small_dir, "ticket_changes")
    source = f"{land}/part*/*.parquet"
    sizes = []
    for _ in _land_in_parts(raw, "exported_at", land):
        out = refresh.refresh_ticket_timeline(spark, source, state, f"{state}/_ck", buckets=4)
        sizes.append(out.count())
    assert sizes == sorted(sizes)
    con = compare.duck(small_dir)
    compare.assert_same(out, con, tickets_sql.TICKET_TIMELINE_SQL)
    before = sorted(map(tuple, out.collect()), key=repr)
    again = refresh.refresh_ticket_timeline(spark, source, state, f"{state}/_ck", buckets=4)
    assert sorted(map(tuple, again.collect()), key=repr) == before


def test_readings_and_hourly_streams_equal_batch(spark, small_dir, tmp_path):
    land = str(tmp_path / "land")
    raw = read_table(spark, small_dir, "weather_payloads")
    source = f"{land}/part*/*.parquet"
    r_state, h_state = str(tmp_path / "readings"), str(tmp_path / "hourly")
    for _ in _land_in_parts(raw, "landed_at", land):
        readings = refresh.refresh_weather_readings(spark, source, r_state, f"{r_state}/_ck", buckets=4)
        hourly = refresh.refresh_hourly_city_means(spark, source, h_state, f"{h_state}/_ck", buckets=4)
    con = compare.duck(small_dir)
    compare.assert_same(readings, con, weather_sql.WEATHER_READINGS_SQL)
    compare.assert_same(hourly, con, weather_sql.WEATHER_HOURLY_CITY_SQL)
    n = readings.count()
    assert refresh.refresh_weather_readings(spark, source, r_state, f"{r_state}/_ck", buckets=4).count() == n


def test_bucket_store_versions_and_empty_buckets(spark, tmp_path):
    store = refresh.BucketStore(spark, str(tmp_path / "store"), "k INT, v STRING, bucket INT")
    first = spark.createDataFrame([(1, "a", 0), (2, "b", 1)], "k int, v string, bucket int")
    store.write(first, [0, 1], batch=0)
    assert sorted(tuple(r) for r in store.read().collect()) == [(1, "a", 0), (2, "b", 1)]
    # Bucket 1 is rewritten with no rows and bucket 0 with a new row; earlier files stay untouched.
    store.write(spark.createDataFrame([(3, "c", 0)], "k int, v string, bucket int"), [0, 1], batch=1)
    assert sorted(tuple(r) for r in store.read().collect()) == [(3, "c", 0)]
    assert store.read([1]) is None
