"""Licences of files, from their notices and from the licence files of the folders above them.

Whole licence files, header blocks and single lines that may hold a notice are compared with full licence
texts, standard headers and short notices by the cosine of their sparse TF-IDF vectors. An SPDX identifier is
taken as it stands. Document frequencies come from the whole corpus, so that words of ordinary prose weigh little.
A file without a notice inherits the licence file of the nearest folder above it. That join runs over distinct
folders, each joined to the folders on its own path, not over files.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.llm.corpus import cut

# Short notices as licences ask for them or as they are commonly written, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",),
    "GPL-2.0": ("This program is licensed under the GNU General Public License, version 2",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License",),
    "MPL-2.0": ("This file is subject to the terms of the Mozilla Public License, version 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License",),
    "ISC": ("Licensed under the ISC License",),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3",),
    "LGPL-2.1": ("This library is licensed under the GNU Lesser General Public License, version 2.1",),
}
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} for more details.

You should have received a copy of the GNU {kind} along with this {work}. If not, see <https://www.gnu.org/licenses/>."""
# Headers that licences ask for at the top of each file. Their first paragraph alone names the licence too.
HEADERS = {
    "GPL-3.0": _GNU_HEADER.format(work="program", kind="General Public License", version="3"),
    "GPL-2.0": _GNU_HEADER.format(work="program", kind="General Public License", version="2"),
    "LGPL-3.0": _GNU_HEADER.format(work="library", kind="Lesser General Public License", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(work="library", kind="Lesser General Public License", version="2.1"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
# Full texts, one file for each licence.
FULL_TEXTS = Path(__file__).with_name("licences")
# A notice holds one of these; other lines and blocks are not compared.
CUE = r"(?i)licen[sc]e|permission is hereby|permission to use|redistribution and use"
SPDX = r"(?i)SPDX-License-Identifier:[ \t(]*([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)"
LICENCE_FILES = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"
MIN_COSINE = 0.7
# Reported for files under a licence file that no template resembles.
UNKNOWN = "unknown"


def terms(line: Column) -> Column:
    """Lower-case words and numbers of a line."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def _template_terms() -> list[tuple[str, list[str]]]:
    texts = [(name, text) for name, short in TEMPLATES.items() for text in short]
    texts += [(name, text) for name, header in HEADERS.items() for text in dict.fromkeys((header, header.split("\n\n")[0]))]
    texts += [(file.stem, file.read_text("utf-8")) for file in sorted(FULL_TEXTS.glob("*.txt"))]
    return [(name, [t for t in re.split(r"[\W_]+", text.lower()) if t]) for name, text in texts]


def _passages(files: DataFrame) -> DataFrame:
    """``path``, ``line_no`` and ``line``: lines and blocks that may hold a notice, and licence files as a whole."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(CUE) & ~line.rlike(SPDX))
    blocks = F.filter(F.split("text", r"\n[ \t\r]*\n", -1), lambda block: block.contains("\n") & block.rlike(CUE))
    whole = F.when(F.col("path").rlike(LICENCE_FILES), F.array("text")).otherwise(F.array().cast("array<string>"))
    return files.where("text IS NOT NULL").select("path", F.posexplode(F.concat(lines, blocks, whole)).alias("line_no", "line"))


def notices(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path``, ``license`` and ``score`` of the best notice of each file (``path``, ``text``) that has one."""
    templates = _template_terms()
    vocabulary = sorted({t for _, ts in templates for t in ts})
    spark = files.sparkSession
    # Document frequency of the templates' words; a word that no template has counts as rare.
    known_terms = F.broadcast(spark.createDataFrame([(t,) for t in vocabulary], "term string"))
    words = files.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).join(known_terms, "term")
    frequency = {r.term: r.n for r in words.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = files.count()
    idf = spark.createDataFrame([(t, _idf(total, frequency.get(t, 0))) for t in vocabulary], "term string, idf double")
    vectors = []
    for number, (name, ts) in enumerate(templates):
        weights = {t: ts.count(t) * _idf(total, frequency.get(t, 0)) for t in ts}
        norm = sum(w * w for w in weights.values()) ** 0.5
        vectors += [(number, name, t, w / norm) for t, w in weights.items()]
    known = F.broadcast(spark.createDataFrame(vectors, "template int, license string, term string, weight double"))
    # One row per word of a candidate passage.
    candidates = _passages(files)
    weighted = (candidates.select("path", "line_no", F.explode(terms(F.col("line"))).alias("term"))
                .groupBy("path", "line_no", "term").agg(F.count(F.lit(1)).alias("tf"))
                .join(F.broadcast(idf), "term", "left")
                .withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(_idf(total, 0)))))
    norms = weighted.groupBy("path", "line_no").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    scores = (weighted.join(known, "term").groupBy("path", "line_no", "template", "license")
              .agg(F.sum(F.col("w") * F.col("weight")).alias("dot")).join(norms, ["path", "line_no"])
              .withColumn("score", F.col("dot") / F.col("norm")).where(F.col("score") >= min_cosine))
    named = files.select("path", F.regexp_replace(F.regexp_extract("text", SPDX, 1), "-(only|or-later)", "").alias("license")).where(
        "license != ''").select("path", "license", F.lit(1.0).alias("score"), F.lit(0).alias("kind"))
    # An identifier counts before any likeness. Ties go to the licence first in the alphabet.
    best = F.min(F.struct("kind", (-F.col("score")).alias("s"), F.col("license"))).alias("best")
    return (scores.select("path", "license", "score", F.lit(1).alias("kind")).unionAll(named)
            .groupBy("path").agg(best).select("path", "best.license", (-F.col("best.s")).alias("score")))


def _idf(total: int, n: int) -> float:
    from math import log

    return log((1 + total) / (1 + n)) + 1


def folder_of(path: Column) -> Column:
    """The folder that holds a file; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``score`` and ``licensed_by`` for every path of ``files`` (``path``, ``text``).

    ``licensed_by`` is the file itself when it has a notice, else the licence file (LICENSE, COPYING) of the nearest
    folder on its path that has one, else null, as is ``license`` then. A licence file whose text is not recognised makes the
    licence ``unknown`` for all that it covers, as terms of its own replace those further up. Null and empty texts have no
    notice. Rows that repeat a path count as one file. Rows with a null path are left out. Of several licence
    files in a folder, the first recognised one by name counts. An empty table gives an empty result; other columns are ignored.
    """
    files = files.where("path IS NOT NULL").select("path", "text")
    own = cut(notices(files))
    with_text = files.where(F.col("path").rlike(LICENCE_FILES) & F.col("text").rlike(r"\S")).select("path").distinct()
    licence_files = with_text.join(own, "path", "left").groupBy(folder_of(F.col("path")).alias("above")).agg(F.min(F.struct(
        F.col("license").isNull(), "path", F.coalesce("license", F.lit(UNKNOWN)).alias("license"), "score")).alias("found"))
    paths = files.select("path").distinct().withColumn("folder", folder_of(F.col("path")))
    parts = F.split("folder", "/")
    # The folder itself and all folders above it, the top one ("") included.
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(licence_files, "above").groupBy("folder")
               .agg(F.max_by("found", F.char_length("above")).alias("found")))
    return (paths.join(own, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "found.license").alias("license"), F.coalesce("score", "found.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("found.path")).alias("licensed_by")))
