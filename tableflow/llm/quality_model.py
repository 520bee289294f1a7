"""Text quality as perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character from the four before it, so it needs no tokenizer and works in any script.
A sequence of five characters is one number. Counts of the trusted text are sharded by sequence, and so is everything
made from them: each order's counts are joined with the totals of their contexts and with the probabilities of the order below.

Documents are scored by joins too. They are dealt into blocks of bounded size; the different sequences of a block, far
fewer than its characters, are joined with the probabilities, and the answers come back to the block's texts. No table of the
model passes through the driver or has to fit into a task.

A document is kept when its perplexity is at most a high quantile of the trusted texts in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.corpus import cut, read_corpus

# Code points count modulo 4096, which tells all alphabets apart; five of them fit into a 64-bit number.
SYMBOL_BITS, ORDER = 12, 5
QUANTILE = 0.995
# A short text says little: its perplexity counts as if it went on for this many average characters.
PRIOR_CHARS = 200
# A language's threshold leans on that of all languages as if it had this many more trusted texts.
PRIOR_TEXTS = 20
# Characters that share one request for probabilities, and characters handled at once within a task.
BLOCK_CHARS, PIECE_CHARS = 1 << 25, 1 << 20


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in lists of about ``PIECE_CHARS`` characters, with each piece's text number.

    Long texts are cut. Every piece begins with the characters before it that its first sequence needs; a text
    begins after blanks.
    """
    owners, pieces, held = [], [], 0
    for owner, text in enumerate(texts):
        text = " " * (ORDER - 1) + (text or "")
        for start in range(0, len(text) - ORDER + 1, PIECE_CHARS):
            owners.append(owner)
            pieces.append(text[start:start + PIECE_CHARS + ORDER - 1])
            held += len(pieces[-1])
            if held >= PIECE_CHARS:
                yield owners, pieces
                owners, pieces, held = [], [], 0
    if pieces:
        yield owners, pieces


def sequences(pieces: list[str]) -> np.ndarray:
    """The sequence that ends at each character, as a number; the first ``ORDER - 1`` of a piece only lead in."""
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) % (1 << SYMBOL_BITS)
    size = len(codes) - ORDER + 1
    values, inside = np.zeros(size, np.int64), np.ones(size, bool)
    for k in range(ORDER):
        values = values << SYMBOL_BITS | codes[k:size + k]
    ends = np.cumsum([len(p) for p in pieces])[:-1]
    for k in range(1, ORDER):
        inside[ends - k] = False
    return values[inside]


def count_sequences(docs: DataFrame) -> DataFrame:
    """``seq`` and ``n`` for every sequence in the column ``text``: how often it occurs where ``trusted`` is true."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for trusted, rows in batch.groupby("trusted"):
                for _, pieces in _pieces(rows["text"].tolist()):
                    seen, n = np.unique(sequences(pieces), return_counts=True)
                    yield pd.DataFrame({"seq": seen, "n": n * int(trusted)})

    return docs.select("text", "trusted").mapInPandas(count, "seq long, n long").groupBy("seq").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts of counts 1, 2 and 3 or more, from the numbers of sequences seen 1 to 4 times."""
    by = {r.n: r.k for r in counts.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("k")).collect()}
    n1, n2 = by.get(1, 0), by.get(2, 0)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    # Small or saturated tables lack some of these counts; half a count is taken off then.
    raw = [k - (k + 1) * y * by.get(k + 1, 0) / by[k] if by.get(k) else 0.5 for k in (1, 2, 3)]
    return [d if 0 < d < k else 0.5 for k, d in zip((1, 2, 3), raw)]


def _ending(order: int) -> Column:
    """The last ``order`` characters of the sequence ``seq``."""
    return F.col("seq").bitwiseAND((1 << SYMBOL_BITS * order) - 1)


def train_model(counts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Discounted counts (``seq``, ``kept``) and contexts (``context``, ``total``, ``freed``) of orders 1, 2 and so on.

    ``counts`` comes from :func:`count_sequences`; sequences without trusted text add nothing.
    """
    counts, orders = counts.where("n > 0"), []
    for order in range(ORDER, 0, -1):
        d1, d2, d3 = _discounts(counts)
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        contexts = counts.groupBy(F.shiftright("seq", SYMBOL_BITS).alias("context")).agg(
            F.sum("n").alias("total"), F.sum(discount).alias("freed"))
        orders.insert(0, (counts.select("seq", (F.col("n") - discount).alias("kept")), contexts))
        # Lower orders count in how many different contexts a sequence occurs, not how often.
        if order > 1:
            counts = cut(counts.groupBy(_ending(order - 1).alias("seq")).agg(F.count(F.lit(1)).alias("n")))
    return orders


def probabilities(wanted: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``seq`` and ``p``, the probability of its last character after the others, for the distinct ``seq`` of ``wanted``.

    Each order gives what its discounts freed to the order below, and the lowest to all characters alike. A
    context never seen leaves everything to the order below.
    """
    below = None
    for order, (counts, contexts) in enumerate(model, start=1):
        asked = wanted.select(_ending(order).alias("seq")).distinct().withColumn("context", F.shiftright("seq", SYMBOL_BITS))
        found = asked.join(counts, "seq", "left").join(contexts, "context", "left").withColumn("shorter", _ending(order - 1))
        if below is None:
            found = found.withColumn("lower", F.lit(2.0 ** -SYMBOL_BITS))
        else:
            found = found.join(below.select(F.col("seq").alias("shorter"), F.col("p").alias("lower")), "shorter")
        below = cut(found.select("seq", (
            F.coalesce(F.col("kept") / F.col("total"), F.lit(0.0))
            + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("lower")).alias("p")))
    return below


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``chars`` and ``nats`` (negative log probability of the whole text) of every row.

    The model is learnt from the rows of ``docs`` whose column ``trusted`` is true.
    """
    return score_by_counts(docs, cut(count_sequences(docs)))


def score_by_counts(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """:func:`score_documents` by the ``counts`` of :func:`count_sequences`, which name every sequence of ``docs``."""
    known = probabilities(counts, train_model(counts))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    dealt = docs.select("doc_id", "lang", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")).repartition(
        blocks, "block")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A partition holds whole blocks, so what is distinct here needs no further exchange.
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for block, rows in batch.groupby("block"):
                for _, pieces in _pieces(rows["text"].tolist()):
                    found.setdefault(block, []).append(np.unique(sequences(pieces)))
                    if len(found[block]) == 16:
                        found[block] = [np.unique(np.concatenate(found[block]))]
        for block, seqs in found.items():
            yield pd.DataFrame({"seq": np.unique(np.concatenate(seqs)), "block": block})

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("seq")
        seqs, cost = answers["seq"].to_numpy(), -np.log(answers["p"].to_numpy())
        chars, nats = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        for owners, pieces in _pieces(rows["text"].tolist()):
            sizes = np.array([len(p) - ORDER + 1 for p in pieces])
            distinct, at = np.unique(sequences(pieces), return_inverse=True)
            sums = np.add.reduceat(cost[np.searchsorted(seqs, distinct)][at], np.cumsum(sizes) - sizes)
            np.add.at(chars, owners, sizes)
            np.add.at(nats, owners, sums)
        return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "lang": rows["lang"], "chars": chars, "nats": nats})

    answers = dealt.mapInPandas(ask, "seq long, block long").join(known, "seq")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, lang string, chars long, nats double")


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``trusted_ids`` names the documents to learn from in its column
    ``doc_id``. Perplexity is per character. A null or empty text has the average perplexity and is kept. A
    language's threshold is the quantile of its own trusted texts, blended with that of all trusted texts; the fewer texts a
    language has, the more the latter counts. A null language is a language of its own. Repeated rows are judged
    alike. Without trusted text nothing can be judged and every row is kept.
    """
    # Written first, so that Spark knows their size and moves the texts for this join only where the ids are many.
    trusted_ids = cut(trusted_ids.select("doc_id").where("doc_id IS NOT NULL").distinct())
    marked = docs.select("doc_id", "lang", "text").join(trusted_ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    counts = cut(count_sequences(marked.withColumn("trusted", F.coalesce("trusted", F.lit(False)))))
    # Only the counts need the marks, so the texts are scored without that join.
    scored = cut(score_by_counts(docs, counts))
    trusted = scored.join(trusted_ids, "doc_id", "left_semi")
    average = trusted.agg((F.sum("nats") / F.sum("chars")).alias("x")).first().x or 0.0
    perplexity = F.exp((F.col("nats") + PRIOR_CHARS * average) / (F.col("chars") + PRIOR_CHARS))
    limits = trusted.select(F.col("lang"), perplexity.alias("perplexity"))
    at = F.percentile_approx("perplexity", quantile, 10_000).alias("own")
    overall = F.lit(limits.agg(at).first().own).cast("double")
    # One row per language, so no task has to gather a whole language for this join.
    languages = F.broadcast(limits.groupBy(F.col("lang").alias("of")).agg(at, F.count(F.lit(1)).alias("n")))
    blended = (F.col("n") * F.col("own") + PRIOR_TEXTS * overall) / (F.col("n") + PRIOR_TEXTS)
    return (scored.join(languages, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "lang", perplexity.alias("perplexity"), F.coalesce(blended, overall).alias("threshold"))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))))


def quality_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, learnt from those labelled as good."""
    labels = read_corpus(spark, data_dir, "labels")
    return judge_quality(read_corpus(spark, data_dir), labels.where("quality = 1"))
