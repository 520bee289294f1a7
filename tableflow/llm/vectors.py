"""Embedding vectors as rows of integers, shared by the operations on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger components could overflow 64 bits when squared differences are added up.
LARGEST_COMPONENT = 1 << 26


def integer_vectors(df: DataFrame, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``df`` with ``vector``: the components times ``scale``, rounded down to integers.

    Only vectors of the given length stay, and none that holds a null, NaN, an infinity or a component beyond
    ``LARGEST_COMPONENT`` after scaling.
    """
    def usable(x):
        return x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST_COMPONENT)

    kept = df.where((F.size(vector_col) == dimensions) & F.forall(vector_col, usable))
    return kept.withColumn("vector", F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of an Arrow column, all ``width`` long, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
