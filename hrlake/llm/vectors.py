"""Vectors of whole Arrow batches as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.text_bytes import spread


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(False))  # NaN sorts above infinity


def longest(vectors: DataFrame, vector_col: str) -> int:
    """The largest number of components of any vector; 0 without vectors."""
    return vectors.agg(F.max(F.size(vector_col))).first()[0] or 0


def integer_rows(vectors: pa.Array, scale: int, width: int, most: int) -> np.ndarray:
    """floor(scale * x) of every component, a row per vector, filled up with zeros to `width`.

    Raises if a number lies beyond `most`, where later sums would no longer be exact.
    """
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(numbers) and np.abs(numbers).max() > most:
        raise OverflowError(f"a component is too large for exact sums: {np.abs(numbers).max() / scale:g}")
    out = np.zeros((len(vectors), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), spread(np.zeros(len(sizes), np.int64), sizes)] = numbers
    return out
