"""A family of sorted runs that grows by batches and merges by levels.

Each batch adds one run: a summary row per key, sorted by key. Once a level holds
`fanout` runs they are merged into one run of the next level. So after n batches
there are about log(n) levels, and every row has been rewritten as often.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.tables import write_once
from hrlake.runtime import fresh_folder

MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


class SortedRuns:
    """Runs with the columns `keys` and `values`; `values` says how equal keys merge: sum, min or max."""

    def __init__(self, spark: SparkSession, keys: list[str], values: dict[str, str], fanout: int = 4, root: str | None = None):
        self.spark, self.keys, self.values, self.fanout = spark, keys, values, fanout
        self.schema = ", ".join(f"{c} BIGINT" for c in [*keys, *values])
        self.root = root or fresh_folder(spark, "runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def add(self, batch: DataFrame, level: int = 0) -> None:
        """Add a run, one row per key, and merge the levels that are full."""
        path = f"{self.root}/level{level}-run{self.written}"
        self.written += 1
        write_once(batch.sortWithinPartitions(*self.keys), path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self.add(self._merged(full), level + 1)

    def merged(self) -> DataFrame:
        """One row per key over all runs."""
        return self._merged(self._paths())

    def entries(self) -> DataFrame:
        """The rows of all runs as they are."""
        return self.spark.read.schema(self.schema).parquet(*self._paths()) if self._paths() else self._merged([])

    def _paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def _merged(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        runs = [self.spark.read.schema(self.schema).parquet(path) for path in paths]
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.unionByName, runs).groupBy(*self.keys).agg(*[MERGES[how](c).alias(c) for c, how in self.values.items()])


def id_ranges(docs: DataFrame, batches: int, id_col: str) -> list[DataFrame]:
    """Cut documents into batches by ranges of their id; null ids join the first batch."""
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()
    if low is None:
        return [docs]
    cuts = sorted({low + (high - low) * i // batches for i in range(1, batches)} - {low})
    doc = F.col(id_col)
    tests = [doc.isNull() | (doc < cuts[0]), *[(doc >= a) & (doc < b) for a, b in zip(cuts, cuts[1:])], doc >= cuts[-1]] if cuts else []
    return [docs.where(test) for test in tests] or [docs]
