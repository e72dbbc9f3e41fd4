"""Find the range that a value falls into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_of(bounds: list[int], value: Column) -> Column:
    """How many of the ascending bounds lie at or below a value, found by halving steps."""
    ordered = F.expr(f"array({', '.join(f'{b}L' for b in bounds)})").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(ordered, at + step - 1) <= value, at + step).otherwise(at))
