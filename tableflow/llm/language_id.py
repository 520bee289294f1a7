"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product of its letters'
vectors, each rotated by its place, so that equal letters in another order give an unrelated vector. A
text is the sum of its runs, and so is a language, over all texts known to be in it. A text is given the
language whose sum points the most nearly in the same direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.corpus import read_corpus

DIMENSIONS = 1024
# Characters, texts and distinct runs handled at once, which bound a task's memory.
BLOCK_CHARS, BLOCK_TEXTS, BLOCK_RUNS = 1 << 20, 256, 8192
UNKNOWN = "und"


@lru_cache(maxsize=None)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=100_000)
def letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The letter's random vector, the same in every process."""
    return np.random.default_rng(code).integers(0, 2, dimensions).astype(np.float32) * 2 - 1


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of three letters in all texts as 63-bit codes, and each one's text. Letters are lower-cased;
    whatever stands between words counts as one blank (0), as do the ends of a text."""
    codes = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    sizes = np.array([len(c) + 2 for c in codes])
    blank = np.zeros(1, np.uint32)
    flat = np.concatenate([x for c in codes for x in (blank, c, blank)]).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    flat[~_letters()[flat]] = 0
    keep = np.concatenate(([True], (flat[1:] != 0) | (flat[:-1] != 0) | (owner[1:] != owner[:-1])))
    flat, owner = flat[keep], owner[keep]
    run = flat[:-2] << np.uint64(42) | flat[1:-1] << np.uint64(21) | flat[2:]
    inside = (owner[2:] == owner[:-2]) & (flat[1:-1] != 0)
    return run[inside], owner[:-2][inside]


def run_vectors(runs: np.ndarray, dimensions: int) -> np.ndarray:
    """One row per run: the product of its letters' vectors rotated by their place."""
    out = np.ones((len(runs), dimensions), np.float32)
    for place in range(3):
        codes = (runs >> np.uint64(21 * place)) & np.uint64((1 << 21) - 1)
        distinct, at = np.unique(codes, return_inverse=True)
        out *= np.stack([np.roll(letter_vector(int(c), dimensions), place) for c in distinct])[at]
    return out


def summed_runs(runs: np.ndarray, owner: np.ndarray, owners: int, dimensions: int) -> np.ndarray:
    """One row per owner: the sum of its runs' vectors."""
    distinct, at = np.unique(runs, return_inverse=True)
    sums = np.zeros((owners, dimensions))
    for start in range(0, len(distinct), BLOCK_RUNS):
        part = distinct[start:start + BLOCK_RUNS]
        inside = (at >= start) & (at < start + len(part))
        counts = np.bincount(owner[inside] * len(part) + at[inside] - start, minlength=owners * len(part))
        sums += counts.reshape(owners, -1).astype(np.float32) @ run_vectors(part, dimensions)
    return sums


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows again in frames of about ``BLOCK_CHARS`` characters and at most ``BLOCK_TEXTS`` texts."""
    for batch in batches:
        chars = batch["text"].fillna("").str.len().cumsum() // BLOCK_CHARS
        for _, rows in batch.groupby([chars, np.arange(len(batch)) // BLOCK_TEXTS], sort=False):
            yield rows


def language_profiles(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The summed vector of each language in ``docs`` (``text``, ``lang``; no nulls), at unit length."""
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in _blocks(batches):
            runs, owner = letter_runs(rows["text"].tolist())
            place, langs = pd.factorize(rows["lang"])
            for lang, vector in zip(langs, summed_runs(runs, place[owner], len(langs), dimensions)):
                sums[lang] = sums.get(lang, 0.0) + vector
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    sums = (docs.select("text", "lang").mapInPandas(bundle, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("vector")).collect())
    profiles = {r.lang: np.array([x.value for x in r.vector]) for r in sums}
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(profiles.items()) if v.any()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (cosine, 0 to 1) for every row of ``docs``.

    A text that is null or has no letter gets ``und`` and 0, as does every text without any profile. Equal
    texts get equal answers, ties go to the language first in the alphabet, and repeated or null ids are kept
    as they are. Only the text is looked at.
    """
    names = list(profiles)
    matrix = np.stack(list(profiles.values())) if names else None

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches):
            n = len(rows)
            runs, owner = letter_runs(rows["text"].fillna("").tolist())
            best, score, known = np.zeros(n, int), np.zeros(n), np.zeros(n, bool)
            if names and len(runs):
                vectors = summed_runs(runs, owner, n, matrix.shape[1])
                cosine = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                best, known = cosine.argmax(axis=1), np.bincount(owner, minlength=n) > 0
                score = np.clip(cosine.max(axis=1), 0, 1) * known
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "score": score.astype(float),
                                "lang_pred": [names[b] if k else UNKNOWN for b, k in zip(best, known)]})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        predict, "doc_id long, score double, lang_pred string")


def language_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the four fifths that are not held out."""
    docs = read_corpus(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    profiles = language_profiles(docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
