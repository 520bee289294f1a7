"""Text rules: case-insensitive matching, keyword categorisation and numeric banding."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_ci(c: Column | str, values: Iterable[str]) -> Column:
    """True when the text equals one of ``values`` ignoring case (no trimming)."""
    return F.lower(_col(c)).isin([v.lower() for v in values])


def categorize(c: Column | str, rules: Sequence[tuple[Sequence[str], str]], default: str) -> Column:
    """Label text by ordered rules ``(substrings, label)``; the first rule with a matching
    case-sensitive substring wins, and no match or a null value gives ``default``."""
    c = _col(c)
    expr = None
    for needles, label in rules:
        hit = F.lit(False)
        for needle in needles:
            hit = hit | F.coalesce(c.contains(needle), F.lit(False))
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def band(value: Column | str, bands: Sequence[tuple[int | None, int | None, str]], default: str) -> Column:
    """Label a number by the first band ``(low, high, label)`` containing it, bounds inclusive and
    ``None`` meaning open; a null value or no matching band gives ``default``."""
    value = _col(value)
    expr = None
    for low, high, label in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value <= high)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
