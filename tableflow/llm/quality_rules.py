"""Line-first quality rules.

Each line is judged by itself: does it read as prose, or is it navigation, a table row, boilerplate or a run
of symbols? Failing lines are removed, and a document that loses too much of its text is rejected.
Everything is built-in column functions over one scan; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.corpus import DOCUMENT_COLUMNS, cut, read_corpus

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Punctuation: prose holds few symbols and exclamation marks; a line with a larger share fails.
MAX_SYMBOL_SHARE = 0.04
# Navigation: a short line of links set apart by marks.
SHORT_LINE_CHARS = 200
NAVIGATION = r"([»›•·>|/][^»›•·>|/]{1,40}){3,}"
# Boilerplate: phrases of page furniture on a short line.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use",
               "terms of service", "enable javascript", "subscribe to our newsletter", "sign in to", "log in to",
               "share on facebook", "click here")
# A document is rejected when the removed lines hold more than this share of its characters.
MAX_LOST_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule; an empty line does not."""
    short = F.char_length(line) <= SHORT_LINE_CHARS
    furniture = F.lower(line).rlike("|".join([NAVIGATION, *BOILERPLATE]))
    return (_count_of(line, SYMBOLS + "!") > MAX_SYMBOL_SHARE * F.char_length(line)) | (short & furniture)


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its passing lines and add ``lost_share``, the share of characters removed.

    A null text stays null and loses nothing, as does an empty one. All other columns are kept; a column
    named ``lost_share`` is replaced.
    """
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n", -1), lambda line: ~line_fails(line)), "\n")
    lost = 1 - F.char_length("_kept") / F.greatest(F.char_length(text_col), F.lit(1))
    return (docs.withColumn("_kept", kept)
            .withColumn("lost_share", F.when(F.char_length(text_col) > 0, lost).otherwise(F.lit(0.0)))
            .withColumn(text_col, F.col("_kept")).drop("_kept"))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of the raw text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one) and ``n_repeat_words`` (words in a run of three words that occurs twice or more).

    Words are parted by ASCII white space. A null text has no words. Columns of these names are replaced.
    Runs are told apart by a 64-bit hash and repeats are found by sorting, so a long text costs little
    more than its length.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("_words")
    triples = F.arrays_zip("_words", F.expr("slice(_words, 2, greatest(size(_words) - 1, 0))").alias("b"),
                           F.expr("slice(_words, 3, greatest(size(_words) - 2, 0))").alias("c"))
    hashes = F.transform(F.slice(triples, F.lit(1), F.greatest(n - 2, F.lit(0))),
                         lambda x: F.xxhash64(x["_words"], x["b"], x["c"]))
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    # A run repeats when its neighbour in sorted order is equal.
    neighbours = F.arrays_zip(F.col("_sorted").alias("it"), F.expr("slice(_sorted, 2, size(_sorted))").alias("after"),
                              F.concat(F.array(F.lit(None)), F.col("_sorted")).alias("before"))
    repeats = F.filter(neighbours, lambda x: (x["it"]["run"] == x["after"]["run"]) | (x["it"]["run"] == x["before"]["run"]))
    places = F.sort_array(F.transform(repeats, lambda x: x["it"]["at"]))
    # Overlapping runs cover a word once: each run adds three words, or as many as lie before the next run.
    covered = F.aggregate(
        F.zip_with("_places", F.expr("slice(_places, 2, size(_places))"),
                   lambda at, after: F.least(F.lit(3), F.coalesce(after - at, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return (docs
            .withColumns({"_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), "_lines": lines})
            .withColumn("_runs", hashes)
            .withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
            .withColumn("_places", F.when(F.col("_sorted").isNotNull(), places))
            .withColumns({
                "n_words": n.cast("long"),
                "word_chars": (F.char_length(text) - _count_of(text, WHITE_SPACE)).cast("long"),
                "n_symbols": _count_of(text, SYMBOLS).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.when(F.col("_places").isNull(), F.lit(0)).otherwise(covered).cast("long")})
            .drop("_words", "_lines", "_runs", "_sorted", "_places"))


def judge_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Clean every document line by line and add its measures, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words or when over half its words repeat; it is kept
    when it passes them and its failing lines hold at most half its characters. The measures are those of
    the raw text, ``text`` is the cleaned one. A null text has no words and is not kept. Repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    measured = clean_lines(text_measures(docs, text_col), text_col)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("lost_share") <= MAX_LOST_SHARE))


def quality_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_share", "base_failed", "kept")


def passing_documents(docs: DataFrame) -> DataFrame:
    """The kept documents with their cleaned text."""
    judged = judge_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    # Written first: a filter on the verdict would be pushed below the measures and evaluate them over and over.
    return cut(judged.select(*DOCUMENT_COLUMNS, "kept")).where("kept").drop("kept")
