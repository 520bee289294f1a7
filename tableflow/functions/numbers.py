"""Lenient number parsing for text extracts.

Spark's own string-to-number cast trims spaces and accepts ``NaN`` and ``Infinity``; extracts here
must treat those as malformed, so every conversion first checks the text against a strict pattern and
only then casts. Everything is a built-in expression, safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number with an optional sign and no surrounding spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number with an optional sign and no surrounding spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text reads as a decimal or exponent number; null for null input."""
    return _col(c).rlike(DECIMAL_TEXT)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is plain optional-sign digits; null for null input."""
    return _col(c).rlike(INTEGER_TEXT)


def decimal_text_to_double(c: Column | str) -> Column:
    """Text to double; anything that is not a decimal or exponent number (``''``, ``NaN``) gives null."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def decimal_text_to_int(c: Column | str) -> Column:
    """Text read as a decimal number, fraction dropped toward zero: ``'1.7'`` gives 1, ``'-1.7'`` -1.

    A plain decimal is cut at its point, so however many decimals follow, nothing is rounded up; only text
    with an exponent goes through a double. Out-of-range values give null.
    """
    c = _col(c)
    whole = F.regexp_replace(c, r"\..*", "")
    plain = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(is_decimal_text(c), F.when(c.rlike("[eE]"), c.try_cast("double").try_cast("int")).otherwise(plain))


def integer_text_to_int(c: Column | str) -> Column:
    """Whole-number text to int; fractions, spaces, ``''`` and out-of-range values give null."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


# Offset between the kelvin and Celsius scales.
KELVIN_OFFSET = "273.15"


def kelvin_to_celsius(c: Column | str, scale: int = 2) -> Column:
    """Kelvin to degrees Celsius on exact decimals, rounded half to even to ``scale`` places."""
    return F.bround(_col(c).try_cast("decimal(37,18)") - F.lit(KELVIN_OFFSET).cast("decimal(6,2)"), scale)
