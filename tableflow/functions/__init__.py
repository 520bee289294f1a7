"""Column-level helpers built only from Spark's built-in expressions (they stay in generated code)."""

from tableflow.functions.numbers import (
    decimal_text_to_double,
    decimal_text_to_int,
    integer_text_to_int,
    is_decimal_text,
    is_integer_text,
    kelvin_to_celsius,
)
from tableflow.functions.text import band, categorize, matches_ci
from tableflow.functions.times import (
    epoch_to_timestamp,
    epoch_to_utc_date,
    epoch_to_utc_text,
    load_time,
    utc_date,
)

__all__ = [
    "band", "categorize", "matches_ci",
    "decimal_text_to_double", "decimal_text_to_int", "integer_text_to_int",
    "is_decimal_text", "is_integer_text", "kelvin_to_celsius",
    "epoch_to_timestamp", "epoch_to_utc_date", "epoch_to_utc_text", "load_time", "utc_date",
]
