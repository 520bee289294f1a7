"""The segmented ordered scan equals a brute-force scan in plain Python for any segment cut."""

import random

import pytest

from tableflow.operators.ordered import first_n, ordered_scan, range_cut_points


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 6)  # one hot key
        rows.append((key, rnd.randint(0, 50), i,
                     None if rnd.random() < 0.5 else rnd.choice("abcd"),
                     None if rnd.random() < 0.3 else rnd.randint(-5, 9)))
    return rows


def _brute(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, group in by_key.items():
        group.sort(key=lambda r: (r[1], r[2]))
        last = None
        total = None
        for i, r in enumerate(group):
            before = last
            if r[3] is not None:
                last = r[3]
            if r[4] is not None:
                total = (total or 0) + r[4]
            out[r[2]] = dict(
                fill=last, fill_before=before, total=total, ordinal=i + 1,
                nxt=group[i + 1][2] if i + 1 < len(group) else None,
                prv=group[i - 1][3] if i > 0 else None,
                first=group[0][4], is_first=i == 0, is_last=i == len(group) - 1)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_segmented_scan_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k int, t int, id int, v string, x int")
    want = _brute(rows)
    for cuts in ([], [25.0], [3.0, 10.0, 11.0, 30.0, 49.0]):
        got = ordered_scan(df, ["t", "id"], ["k"], fills={"fill": "v"}, fills_before={"fill_before": "v"},
                           sums={"total": "x"}, ordinal="ordinal", nexts={"nxt": "id"}, prevs={"prv": "v"},
                           firsts={"first": "x"}, is_first="is_first", is_last="is_last",
                           cut_points=cuts, segment_by="t").collect()
        assert len(got) == len(rows)
        for r in got:
            assert {k: r[k] for k in want[r.id]} == want[r.id], (cuts, r)


def test_keyless_scan_and_auto_cut_points(spark):
    rows = _rows(3, 300)
    df = spark.createDataFrame(rows, "k int, t int, id int, v string, x int")
    cuts = range_cut_points(df.select("t"), "t", rows_per_segment=40)
    assert len(cuts) >= 3
    got = ordered_scan(df, ["t", "id"], ordinal="ordinal", sums={"total": "x"}, rows_per_segment=40).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[2]))
    expect, running = {}, None
    for i, r in enumerate(ordered):
        if r[4] is not None:
            running = (running or 0) + r[4]
        expect[r[2]] = (i + 1, running)
    assert {r.id: (r.ordinal, r.total) for r in got} == expect


def test_first_n_per_group_and_global(spark):
    df = spark.createDataFrame([(k, i) for k in range(3) for i in range(10)], "k int, i int")
    per = first_n(df, 3, ["i"], ["k"]).collect()
    assert sorted((r.k, r.i) for r in per) == [(k, i) for k in range(3) for i in range(3)]
    assert [r.i for r in first_n(df, 4, ["i"]).collect()] == [0, 0, 0, 1]


def test_convenience_operators(spark):
    from pyspark.sql import functions as F

    from tableflow.operators.ordered import fill_forward, running_total, seed_first, time_to_next, with_ordinal

    rows = [(1, 0, None, 1), (1, 60, "a", None), (1, 60, None, 2), (1, 7200, None, 3), (2, 30, None, None), (2, 90, "b", 4)]
    df = spark.createDataFrame(rows, "k int, t long, v string, x int").withColumn("id", F.monotonically_increasing_id())
    for cuts in ([], [50.0]):
        kw = dict(cut_points=cuts, segment_by="t")
        filled = fill_forward(df, ["v"], ["t", "id"], ["k"], **kw).orderBy("k", "t", "id").collect()
        assert [r.v for r in filled] == [None, "a", "a", "a", None, "b"]
        totals = running_total(df, {"s": "x"}, ["t", "id"], ["k"], keep_nulls=True, **kw).orderBy("k", "t", "id")
        assert [r.s for r in totals.collect()] == [1, None, 3, 6, None, 4]
        ords = with_ordinal(df, "n", ["t", "id"], **kw).orderBy("n").collect()
        assert [r.n for r in ords] == [1, 2, 3, 4, 5, 6] and [r.t for r in ords] == sorted(r[1] for r in rows)
        gaps = time_to_next(df, ["k"], "t", ["t", "id"], last=0.0, **kw).orderBy("k", "t", "id").collect()
        assert [r.hours for r in gaps] == [60 / 3600, 0.0, 7140 / 3600, 0.0, 60 / 3600, 0.0]
        seeded = seed_first(df, "v", "", F.col("v").isNull(), ["k"], ["t", "id"], **kw).orderBy("k", "t", "id")
        assert [r.v for r in seeded.collect()] == ["", "a", None, None, "", "b"]


def test_null_keys_keep_their_rows_when_segmented(spark):
    rows = [(None, 1, "a"), (None, 5, None), (None, 9, None), (1, 2, "b"), (1, 8, None)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    for cuts in ([], [4.0], [4.0, 6.0]):
        got = ordered_scan(df, ["t"], ["k"], fills={"f": "v"}, ordinal="n", cut_points=cuts,
                           segment_by="t").collect()
        assert sorted((r.k or 0, r.t, r.f, r.n) for r in got) == \
            [(0, 1, "a", 1), (0, 5, "a", 2), (0, 9, "a", 3), (1, 2, "b", 1), (1, 8, "b", 2)]


def test_only_keys_above_the_budget_are_cut(spark):
    """Any number of ordinary keys adds nothing to the summary of segments, and the scan still equals brute force."""
    from tableflow.operators.ordered import large_keys, segment_large_keys

    rows = _rows(5) + [(None, t, 10_000 + t, "n" if t % 7 == 0 else None, 1) for t in range(60)]
    rows += [(100 + i, i % 50, 20_000 + i, "x", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, t int, id int, v string, x int")
    n, large, cuts = large_keys(df, ["k"], "t", rows_per_segment=50)
    counts = {k: sum(r[0] == k for r in rows) for k in {r[0] for r in rows}}
    hot = {k for k, c in counts.items() if c > 50}
    assert n == len(rows) and {r.k for r in large.collect()} == hot and None in hot
    pieces = {(r.k, r.s) for r in segment_large_keys(df, ["k"], large, "t", cuts, "s").collect()}
    assert {k for k, s in pieces if s > 0} == hot and {k for k, s in pieces if s == 0} == set(counts) - hot
    assert sum(s > 0 for _, s in pieces) <= len(hot) * (sum(counts[k] for k in hot) // 50 + 1)
    want = _brute(rows)
    got = ordered_scan(df, ["t", "id"], ["k"], fills={"fill": "v"}, fills_before={"fill_before": "v"}, sums={"total": "x"},
                       ordinal="ordinal", nexts={"nxt": "id"}, prevs={"prv": "v"}, firsts={"first": "x"},
                       is_first="is_first", is_last="is_last", rows_per_segment=50)
    assert got.columns[:5] == df.columns and "_seg" not in got.columns
    got = got.collect()
    assert len(got) == len(rows)
    for r in got:
        assert {k: r[k] for k in want[r.id]} == want[r.id], r
