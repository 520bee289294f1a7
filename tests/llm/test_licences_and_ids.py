"""Licence files of unknown terms, and token ids above two bytes. All texts are made up."""

import json

import numpy as np

from tableflow.llm import license_scan, token_store


def test_an_unrecognised_licence_file_stops_the_inheritance(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a.c", "int x;"), ("vendor/LICENSE", "All rights reserved. Do not copy."),
             ("vendor/a.c", "int y;"), ("vendor/deep/b.c", None), ("vendor/own/b.c", "// SPDX-License-Identifier: ISC"),
             ("empty/LICENSE", " \n"), ("empty/c.c", "int z;"), ("both/COPYING", "Ask us."), ("both/LICENSE", "Released under the MIT License."),
             ("both/d.c", "")]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.licensed_by) for r in found} == {
        "LICENSE": ("MIT", "LICENSE"), "a.c": ("MIT", "LICENSE"), "vendor/LICENSE": ("unknown", "vendor/LICENSE"),
        "vendor/a.c": ("unknown", "vendor/LICENSE"), "vendor/deep/b.c": ("unknown", "vendor/LICENSE"),
        "vendor/own/b.c": ("ISC", "vendor/own/b.c"), "empty/LICENSE": ("MIT", "LICENSE"), "empty/c.c": ("MIT", "LICENSE"),
        "both/COPYING": ("MIT", "both/LICENSE"), "both/LICENSE": ("MIT", "both/LICENSE"), "both/d.c": ("MIT", "both/LICENSE")}


def test_large_vocabularies_keep_their_ids(spark, tmp_path):
    words = {f"w{i}": i * 1000 for i in range(100)}
    tokenizer = {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
                 "pre_tokenizer": {"type": "Whitespace"}, "post_processor": None, "decoder": None,
                 "model": {"type": "WordLevel", "vocab": words, "unk_token": "w0"}}
    (tmp_path / "words.json").write_text(json.dumps(tokenizer))
    docs = spark.createDataFrame([(1, "w99 w1"), (1, "w70"), (None, None), (2, "w66 w65")], "doc_id long, text string")
    manifest = token_store.write_tokens(docs, str(tmp_path / "store"), str(tmp_path / "words.json"))
    rows = token_store.read_tokens(spark, str(tmp_path / "store"), manifest).orderBy("start").collect()
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [
        (None, [0]), (1, [70_000, 0]), (1, [99_000, 1_000, 0]), (2, [66_000, 65_000, 0])]
    assert token_store.write_tokens(docs.limit(0), str(tmp_path / "none"), str(tmp_path / "words.json")) == []
