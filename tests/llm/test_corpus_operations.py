"""Corpus operations against brute-force versions, round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tableflow.llm import (exact_dedup, language_id, license_scan, links, mixing, near_dedup, packing,
                           quality_model, quality_rules, token_store)
from tableflow.llm.corpus import cut, settled
from tableflow.llm.words import WordEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, kept boolean, row int"
WORDS = ["river", "stone", "light", "garden", "winter", "copper", "window", "letter", "marble", "signal", "harbor",
         "meadow", "candle", "silver", "thunder", "velvet", "whisper", "cotton", "branch", "pepper"]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "ly"]) for _ in range(words)) + "."


def table(spark, texts, ids=None, lang="en", source="src0"):
    """Documents with the usual columns and some whose names clash with those the operations add."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), 7, None, 1) for i, t in zip(ids, texts)], SCHEMA)


ODD = [None, "", " ", "\n\n", "x", "same text", "same text", "é" * 3000, prose(1, 30_000), "a  b \n c ", "<|endoftext|> a"]


def test_exact_duplicates_match_grouping_by_text(spark):
    texts = ODD + ["p" * 64, "p" * 64, "p" * 65, "p" * 600 + "a", "p" * 600 + "b", "p" * 600 + "b"]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        same = [j for j, u in enumerate(plain) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    docs = table(spark, ["a" * 70 + "1", "a" * 70 + "2", "a" * 70 + "1", "a" * 70 + "2", "n", "n"], [5, 5, 1, 1, None, None])
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 2, True), (0, 0, 2, True), (1, 5, 2, False), (1, 5, 2, False), (5, 5, 2, True), (5, 5, 2, True)]


def test_exact_duplicates_table_has_one_row_per_document(spark, tmp_path):
    table(spark, ["a", "b", "b", "c"], [1, 1, None, None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = exact_dedup.exact_duplicates_table(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text_sha256) for r in rows) == sorted(
        (i, hashlib.sha256(t).hexdigest()) for i, t in [(1, b"a"), (1, b"b"), (0, b"b"), (0, b"c")])


def _whole_ids(name, text, end):
    encoder = WordEncoder(tokenizer_path(name))
    encoder._tokenizer.encode_special_tokens = True
    return [*encoder._tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_plain_words_are_not_split_again(name, monkeypatch):
    encoder, rng, whole = WordEncoder(tokenizer_path(name)), random.Random(4), []
    letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
    texts = ["".join(rng.choice([*letters, *" .,\n'"]) for _ in range(60)) for _ in range(2000)]
    assert all(encoder.encode(text) == encoder._whole(text) for text in texts)
    monkeypatch.setattr(encoder, "_whole", lambda text, encode=encoder._whole: whole.append(text) or encode(text))
    encoder.encode("Start " + " ".join("".join(rng.choices("aéßÜxyz", k=9)) + rng.choice(["", ".", ",\nÀb"]) for _ in range(500)))
    assert whole == ["Start"]


def test_token_store_round_trip(spark, tmp_path):
    texts, name = [*ODD, prose(2), "tab\there \n\n next"], "byte_bpe_50k.json"
    manifest = token_store.write_tokens(table(spark, texts), str(tmp_path), tokenizer_path(name))
    rows = token_store.read_tokens(spark, str(tmp_path), manifest).orderBy("start").collect()
    start = 0
    for i, (r, text) in enumerate(zip(rows, texts, strict=True)):
        want = _whole_ids(name, text, 0)
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, want)
        start += len(want)
    shard = token_store.ShardReader(str(tmp_path), manifest[0]["path"], token_store.read_dictionary(str(tmp_path)))
    assert shard.read(0).tolist() == [0]


def test_packing_loses_nothing_and_pads_nothing(spark):
    texts, name = ODD + [prose(i, 50 * i) for i in range(1, 30)], "word_bpe_49k.json"
    pieces = packing.pack_documents(table(spark, texts), tokenizer_path(name), window=256).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [t for p in own for t in np.frombuffer(p.ids, "<u4")] == _whole_ids(name, text, 1)
    for s in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256 and at & (at - 1) == 0


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_text_measures_match_plain_counting(spark):
    texts = ODD + ["a b a b a b a", "x y z\nx y z\n\nx y z", "one two three one two three", "#*$ %&|<> a!"]
    rows = quality_rules.text_measures(table(spark, texts)).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(texts[r.doc_id])


def test_quality_rules_clean_lines_and_reject_junk(spark):
    good, junk = prose(3), " | ".join(WORDS * 4)
    rows = {r.doc_id: r for r in quality_rules.judge_documents(table(spark, [good, junk, f"{good}\nAccept cookies", None])).collect()}
    assert [rows[i].kept for i in range(4)] == [True, False, True, False]
    assert rows[2].text == good


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(0), list(ODD)
    for family in range(12):
        base = prose(100 + family).split(" ")
        for edits in (0, 0, 1, 1, 2, 3, 8, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy))

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""}

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in range(3):
        for a in range(len(texts)):
            for b in range(a):
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert sum(got[i] == root[i] for i in range(len(texts))) >= 0.97 * len(texts)


def test_one_of_each_group_keeps_null_ids_and_one_row_of_a_repeated_id(spark):
    docs = table(spark, [prose(1), prose(1), prose(1), prose(2), prose(3)], [4, 4, 6, None, 7])
    rows = near_dedup.one_of_each_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, prose(2)), (4, prose(1)), (7, prose(3))]


def test_no_link_is_lost_in_a_loose_family(spark):
    """Copies that are mostly just too unlike each other, so that a hub finds few of the links."""
    rng, base = random.Random(3), [f"w{i}" for i in range(600)]
    texts = []
    for n in range(80):
        copy, size = list(base), rng.randrange(40, 80)
        start = rng.randrange(len(base) - size)
        copy[start:start + size] = [f"own{n}x{i}" for i in range(size)]
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(596)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < len(texts)
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert got == dict(enumerate(root))


def test_a_passage_repeated_in_one_text_only_does_not_hide_a_near_duplicate(spark):
    for seed in range(5):
        common, passage = prose(500 + seed, 300), f"own{seed} " + prose(600 + seed, 8)
        texts = [f"{common} {' '.join([passage] * 2)}", f"{common} {' '.join([passage] * 300)}"]
        assert {r.group_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()} == {0}


def test_signatures_estimate_probability_jaccard():
    a, b = prose(7, 400), prose(7, 400)[:2000] + prose(8, 60)
    owner, hashes, weights = near_dedup.shingles([a.encode(), b.encode()])
    s = near_dedup.signatures(owner, hashes, weights, 2, 4096)
    x, y = set(hashes[owner == 0]), set(hashes[owner == 1])
    assert abs((s[0] == s[1]).mean() - len(x & y) / len(x | y)) < 0.05


def test_connected_groups_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200)]
    got = {r.item: r.root for r in links.connected_groups(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_shuffle_files_go_once_a_table_is_written(spark):
    def files() -> int:
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return len(re.findall(r"shuffle_\d+_\d+_\d+\.data", found))

    numbers, before = spark.range(1000).repartition(3, "id"), files()
    written = cut(numbers)
    assert files() <= before
    assert written.count() == 1000 and cut(numbers).count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_tables_on_the_way_to_a_result_are_removed(spark):
    made = []

    @settled
    def inner():
        made.append(cut(spark.range(5)))
        return made[-1].where("id > 1")

    @settled
    def outer():
        made.append(inner())
        return made[-1].where("id > 2")

    def there(df) -> bool:
        return os.path.exists(df.inputFiles()[0].removeprefix("file://"))

    kept, result = cut(spark.range(3)), outer()
    assert [r.id for r in result.orderBy("id").collect()] == [3, 4] and kept.count() == 3
    assert there(result) and there(kept) and not any(map(there, made))


def test_language_profiles_tell_languages_apart(spark):
    langs = {"aa": "the of and to in is that was for", "bb": "der die und das ist nicht von mit ein"}
    rng = random.Random(1)
    texts = [(k, " ".join(rng.choice(v.split()) for _ in range(30))) for k, v in langs.items() for _ in range(20)]
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(texts)], "doc_id long, text string, lang string")
    profiles = language_id.language_profiles(docs.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in language_id.identify_languages(docs, profiles).collect()}
    assert all(got[i].lang_pred == k and 0 <= got[i].score <= 1 for i, (k, _) in enumerate(texts))
    odd = language_id.identify_languages(table(spark, [None, "", "12 34!"]), profiles).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_language_vectors_do_not_depend_on_the_slices(monkeypatch):
    texts = [prose(1), "", "1 2", prose(2, 300), "\u4eca\u5929\u5929\u6c14\u5f88\u597d"]
    runs, owner = language_id.letter_runs(texts)
    plain = np.zeros((len(texts), 64))
    for run, text in zip(runs, owner):
        plain[text] += language_id.run_vectors(np.array([run]), 64)[0]
    monkeypatch.setattr(language_id, "BLOCK_RUNS", 7)
    assert np.array_equal(language_id.summed_runs(runs, owner, len(texts), 64), plain)


def test_quality_model_spots_junk(spark):
    texts = [prose(i) for i in range(80)] + ["@#%^ ZZXQ!! " * 40, None, ""]
    docs = table(spark, texts)
    rows = {r.doc_id: r.kept for r in quality_model.judge_quality(docs, spark.range(80).select(F.col("id").alias("doc_id"))).collect()}
    assert not rows[80] and rows[81] and rows[82] and sum(rows[i] for i in range(80)) >= 78


def test_texts_are_scored_without_the_join_that_marks_them(spark, monkeypatch):
    plans = {}

    def noted(df):
        plans.setdefault(tuple(df.columns), df._jdf.queryExecution().optimizedPlan().toString())
        return cut(df)

    monkeypatch.setattr(quality_model, "cut", noted)
    docs = table(spark, [prose(i) for i in range(8)])
    assert quality_model.judge_quality(docs, docs.where("doc_id < 6")).count() == 8
    assert "LeftOuter" in plans["seq", "n"]
    assert "LeftOuter" not in plans["doc_id", "lang", "chars", "nats"]


def test_perplexities_match_a_plain_model(spark, monkeypatch):
    """The same estimate from dictionaries of strings, character by character."""
    order = quality_model.ORDER
    monkeypatch.setattr(quality_model, "PIECE_CHARS", 100)  # so that the texts are cut
    texts = [prose(i, 40) for i in range(12)] + ["Ça alors, où ça ?", "x", "", None]
    counts = Counter()
    for text in texts[:8]:
        padded = " " * (order - 1) + text
        counts.update(padded[i:i + order] for i in range(len(text)))
    orders = {}
    for k in range(order, 0, -1):
        seen = Counter(counts.values())
        y = seen[1] / (seen[1] + 2 * seen[2]) if seen[1] else 0.5
        cuts = [c - (c + 1) * y * seen[c + 1] / seen[c] if seen[c] else 0.5 for c in (1, 2, 3)]
        cuts = [d if 0 < d < c else 0.5 for c, d in zip((1, 2, 3), cuts)]
        total, freed = Counter(), Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            freed[gram[:-1]] += cuts[min(n, 3) - 1]
        orders[k] = counts, cuts, total, freed
        counts = Counter(gram[1:] for gram in counts)

    def chance(gram):
        if not gram:
            return 1 / 4096
        counts, cuts, total, freed = orders[len(gram)]
        lower = chance(gram[1:])
        if gram[:-1] not in total:
            return lower
        own = counts[gram] - cuts[min(counts[gram], 3) - 1] if gram in counts else 0
        return (own + freed[gram[:-1]] * lower) / total[gram[:-1]]

    scored = quality_model.score_documents(table(spark, texts).withColumn("trusted", F.expr("doc_id < 8"))).collect()
    assert len(scored) == len(texts)
    for row in scored:
        text = texts[row.doc_id] or ""
        padded = " " * (order - 1) + text
        assert row.chars == len(text)
        assert row.nats == pytest.approx(-sum(np.log(chance(padded[i:i + order])) for i in range(len(text))))


def test_shortages_go_to_siblings_before_ancestors():
    mix = mixing.Mixture({"web": ("a", "b"), "books": ("c",)}, ("en",))
    available = {("web", "en", "a"): 10, ("web", "en", "b"): 1000, ("books", "en", "c"): 1000}
    assert mixing.share_budget(mix, available, 400) == {
        ("web", "en", "a"): 10, ("web", "en", "b"): 190, ("books", "en", "c"): 200}


def test_mixture_takes_the_longest_prefix_of_each_leaf(spark):
    docs = table(spark, ["x" * 40] * 200 + [None], source="a").unionAll(table(spark, ["x" * 40] * 50, range(300, 350), None, None))
    mix = mixing.Mixture({"web": ("a",)}, ("en",), {"web": 0.5, mixing.OTHER: 0.5})
    got = {r.source: r.tokens for r in mixing.mix_sources(docs, mix, share=0.2, epochs=2).groupBy("source").agg(
        F.sum(F.col("copies") * F.greatest(F.lit(1), F.coalesce(F.length("text"), F.lit(0)) / 4)).alias("tokens")).collect()}
    assert all(240 <= t <= 251 for t in got.values()) and len(got) == 2


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/x.txt", prose(1)), ("a/y.txt", None), ("a/b/z.txt", prose(2) + "\nLicensed under CC BY-NC 4.0."), (None, "x"),
    ], "path string, text string")
    got = {r.path: (r.license, r.licensed_by) for r in license_scan.scan_licenses(files).collect()}
    assert got == {"LICENSE": ("MIT", "LICENSE"), "a/b/COPYING": ("Apache-2.0", "a/b/COPYING"), "a/y.txt": ("MIT", "LICENSE"),
                   "a/b/c/x.txt": ("Apache-2.0", "a/b/COPYING"), "a/b/z.txt": ("CC-BY-NC-4.0", "a/b/z.txt")}


def test_licence_texts_headers_and_identifiers_are_recognised(spark):
    """Standard wordings with made-up owners."""
    mit = """The MIT License (MIT)\n\nCopyright (c) 2020 Some Owner\n
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
so, subject to the following conditions:\n
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
    gpl = """# Copyright 2020 Some Owner\n#\n# This file is part of Thing.\n#
# Thing is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#
# Thing is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU General Public License for more details.\n\nimport os\n"""
    bsd = (license_scan.FULL_TEXTS / "BSD-2-Clause.txt").read_text("utf-8")
    texts = {"m/LICENSE": mit, "m/a.py": "import os", "g.py": gpl, "b/LICENSE": "Copyright 2020 Some Owner\n" + bsd,
             "i.c": "// SPDX-License-Identifier: ISC\nint x;", "d.c": "/* SPDX-License-Identifier: BSD-2-Clause */"}
    files = spark.createDataFrame([*texts.items(), *((f"p{i}", prose(i)) for i in range(20))], "path string, text string")
    got = {r.path: r.license for r in license_scan.scan_licenses(files).where("license IS NOT NULL").collect()}
    assert got == {"m/LICENSE": "MIT", "m/a.py": "MIT", "g.py": "GPL-3.0", "b/LICENSE": "BSD-2-Clause", "i.c": "ISC", "d.c": "BSD-2-Clause"}


def test_checksum_column_is_unsigned_crc32(spark):
    row = packing.packed_corpus(table(spark, [None])).first()
    assert row.ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())
