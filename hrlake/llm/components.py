"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.llm.tables import stored


def _stars(pairs: DataFrame) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them, first those above the node, then those below."""
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    down = above.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("m"))
    tied = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return tied.union(lowest).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """node and root, the smallest number that links lead to, for every node of `pairs` that isn't its own root.

    `pairs` has the columns a and b. Each round is written out, so the work
    before it is never repeated; the number of rounds grows with the logarithm
    of the longest chain.
    """
    now = stored(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if seen == state or seen[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        now = stored(_stars(now), "components")
