"""Mixing sources to target weights with hierarchical token budgets.

Weights sit on a tree of domain, language and source. The budget flows from the root to the leaves in
proportion to the weights. A part that cannot spend its share (too few tokens, even when repeated for the
allowed epochs) passes the rest to its siblings; only what a whole family cannot spend reaches the
parent's siblings.

Every leaf then takes a prefix, counted in tokens, of its documents in a seeded random order: whole
epochs first, then the beginning of one more. The order is a hash, so the prefix is a threshold on that
hash. It is found by narrowing a range of hash values with one aggregate per step, and applied as a plain
filter. No document text is shuffled and no leaf is sorted in one task, however large it is.

The tree is configuration, so its leaves are few and known; sources it does not name share one leaf per
domain and language. Totals per leaf are all that reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.corpus import DOCUMENT_COLUMNS, read_corpus

OTHER = "other"
# Steps of narrowing a leaf's threshold: 64 bits, 8 per step.
DIGITS, DIGIT_BITS = 8, 8


@dataclass(frozen=True)
class Mixture:
    """Target weights: ``domains`` maps a domain to its sources; weights default to 1 among siblings.

    ``languages`` lists the languages told apart; all others, and null, count as ``other``.
    """

    domains: dict[str, tuple[str, ...]]
    languages: tuple[str, ...]
    domain_weights: dict[str, float] = field(default_factory=dict)
    language_weights: dict[str, float] = field(default_factory=dict)
    source_weights: dict[str, float] = field(default_factory=dict)

    def leaves(self) -> list[tuple[str, str, str]]:
        return [(domain, language, source) for domain, sources in {**self.domains, OTHER: ()}.items()
                for language in (*self.languages, OTHER) for source in (*sources, OTHER)]

    def weight(self, path: tuple[str, ...]) -> float:
        return (self.domain_weights, self.language_weights, self.source_weights)[len(path) - 1].get(path[-1], 1.0)

    def leaf_number(self, lang: Column, source: Column) -> Column:
        """Position in :meth:`leaves` of a row's leaf."""
        known = {s: d for d, sources in self.domains.items() for s in sources}
        pairs = [F.lit(x) for item in known.items() for x in item] or [F.lit(OTHER), F.lit(OTHER)]
        known_source = F.when(source.isin(*known), source).otherwise(F.lit(OTHER)) if known else F.lit(OTHER)
        known_source = F.coalesce(known_source, F.lit(OTHER))
        domain = F.coalesce(F.try_element_at(F.create_map(*pairs), known_source), F.lit(OTHER))
        language = F.coalesce(F.when(lang.isin(*self.languages), lang), F.lit(OTHER))
        numbers = [F.lit(x) for i, leaf in enumerate(self.leaves()) for x in ("\t".join(leaf), i)]
        return F.element_at(F.create_map(*numbers), F.concat_ws("\t", domain, language, known_source))


def share_budget(mixture: Mixture, available: dict[tuple[str, str, str], int], budget: float,
                 path: tuple[str, ...] = ()) -> dict[tuple[str, str, str], float]:
    """Tokens each leaf under ``path`` may spend; ``available`` bounds every leaf."""
    if len(path) == 3:
        return {path: min(budget, available[path])}
    children = sorted({leaf[:len(path) + 1] for leaf in available if leaf[:len(path)] == path})
    capacity = {c: sum(n for leaf, n in available.items() if leaf[:len(c)] == c) for c in children}
    shares = dict.fromkeys(children, 0.0)
    open_children = [c for c in children if capacity[c] > 0 and mixture.weight(c) > 0]
    left = min(budget, sum(capacity[c] for c in open_children))
    while open_children and left > 1e-9:
        total = sum(mixture.weight(c) for c in open_children)
        full = [c for c in open_children if left * mixture.weight(c) / total >= capacity[c]]
        if not full:
            shares |= {c: left * mixture.weight(c) / total for c in open_children}
            break
        for c in full:
            shares[c] = capacity[c]
        left -= sum(capacity[c] for c in full)
        open_children = [c for c in open_children if c not in full]
    out: dict[tuple[str, str, str], float] = {}
    for c in children:
        out |= share_budget(mixture, available, shares[c], c)
    return out


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text, estimated as a quarter of its bytes, one at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def mix_sources(docs: DataFrame, mixture: Mixture, share: float = 0.5, epochs: int = 1, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """The input rows chosen for the mixture, with ``copies``: how many epochs use the row (1 or more).

    The budget is ``share`` of the tokens of ``docs``. A leaf never takes more than ``epochs`` times its
    tokens. A document is taken whole; the one that crosses a leaf's budget stays out. Rows with equal ids
    share their place in the order and are taken together or not at all, so a leaf may stay below its
    budget by such a group. Null text counts as one token, a null language or source as ``other``, and a
    null id as one more id. An empty table gives an empty result. All input columns are kept; one named
    ``copies`` is replaced.
    """
    leaf = mixture.leaf_number(F.col(lang_col), F.col(source_col))
    # Unsigned order of the hash, cut into digits of 8 bits.
    place = F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = docs.select(leaf.alias("leaf"), place.alias("place"), estimated_tokens(F.col(text_col)).alias("tokens"))
    leaves = mixture.leaves()
    totals = {leaves[r.leaf]: r.tokens for r in rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    budgets = share_budget(mixture, {k: n * epochs for k, n in totals.items()}, share * sum(totals.values()))
    left, whole, prefix = {}, {}, {}
    for k, budget in budgets.items():
        number = leaves.index(k)
        whole[number] = int(budget // totals[k])
        left[number], prefix[number] = budget - whole[number] * totals[k], 0
    for step in range(DIGITS if left else 0):
        shift = 64 - DIGIT_BITS * (step + 1)
        digit = F.shiftrightunsigned("place", shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        at_edge = F.lit(True) if not step else (
            F.shiftrightunsigned("place", shift + DIGIT_BITS) == _by_leaf(prefix, F.col("leaf")))
        sums = rows.where(at_edge).groupBy("leaf", digit.alias("digit")).agg(F.sum("tokens").alias("tokens")).collect()
        by_leaf: dict[int, list[tuple[int, int]]] = {}
        for r in sums:
            by_leaf.setdefault(r.leaf, []).append((r.digit, r.tokens))
        for number in prefix:
            edge = (1 << DIGIT_BITS) - 1
            for d, tokens in sorted(by_leaf.get(number, [])):
                if tokens > left[number]:
                    edge = d
                    break
                left[number] -= tokens
            prefix[number] = prefix[number] << DIGIT_BITS | edge
    # Rows before the edge are in; a row exactly at the edge did not fit.
    limit = {k: v - (1 << 63) for k, v in prefix.items()}
    unsigned = place.bitwiseXOR(F.lit(-(1 << 63)))
    copies = _by_leaf(whole, leaf) + (unsigned < _by_leaf(limit, leaf)).cast("int")
    return docs.withColumn("copies", copies.cast("int")).where(F.col("copies") > 0)


def _by_leaf(values: dict[int, int], leaf: Column) -> Column:
    if not values:
        return F.lit(0).cast("long")
    return F.element_at(F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v).cast("long"))]), leaf)


# The default mixture: three domains over the corpus' feeds, English at half weight of the text.
CORPUS_MIXTURE = Mixture(
    domains={"web": tuple(f"src{i}" for i in range(10)), "books": tuple(f"src{i}" for i in range(10, 15)),
             "forums": tuple(f"src{i}" for i in range(15, 20))},
    languages=("en", "de", "fr", "es"),
    domain_weights={"web": 0.5, "books": 0.3, "forums": 0.2},
    language_weights={"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1},
)


def mixture_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for the default mixture, up to four epochs of a source."""
    return mix_sources(read_corpus(spark, data_dir), CORPUS_MIXTURE, share=0.5, epochs=4).select(
        *DOCUMENT_COLUMNS, "copies")
