"""Mix document sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again and again, up to
`max_repeats` passes. A copy of a document gets a virtual finish time: the words
its source has sent up to and including it, divided by the source's target.
Merging all sources by that time keeps them in proportion at every point, and
at time 1 each source has sent its target and the mix its total budget; copies
beyond it are cut off. A copy that time 1 falls into stays if its middle has
been sent, so a source ends within half a document of its target.

The words sent so far are a running sum over each source. It is computed in
slices of the shuffled order, so that a source of any size spreads over many
tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.tables import packed, stored, unpacked

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int) -> DataFrame:
    """One row per source: source, source_size and target.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and share
    the words of all. A target stops at `max_repeats` times its source's size;
    the excess is shared out again by weight among the others. The windows
    below order one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("most", F.col("source_size") * max_repeats)
    # Filling sources up in the order of most / weight, each gives the level that
    # the rest would share; the highest one is the level at which all is shared.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    share = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max("level").over(everything)
    sources = sources.withColumn("level", left / share)
    return sources.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def schedule(docs: DataFrame, max_repeats: int = 3, seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, text_hash, source, size in words, source_size, target, sent and copies.

    `sent` counts the source's words up to and including the document in one
    pass, `copies` how often the mix takes it. A null text has no words. Rows
    that repeat an id are documents of their own.
    """
    text_hash = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    sizes = docs.select(docs[id_col].alias("doc_id"), text_hash.alias("text_hash"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"))
    sizes = stored(sizes, "mix-sizes")
    slices = 1 + math.ceil(sizes.count() / ROWS_PER_SLICE)
    targets = source_targets(sizes, max_repeats)
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    # The slice is the position of the hash among all 64-bit values.
    part = F.floor((order / F.lit(2.0**64) + 0.5) * slices)
    placed = sizes.withColumn("place", order).withColumn("slice", part)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "slice").agg(F.sum("size").alias("words")).withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    starts = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(F.col("source").alias("from"), F.col("slice").alias("at"), "start", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "text_hash", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = placed.withColumn("sent", F.sum("size").over(within)).join(starts, F.col("source").eqNullSafe(F.col("from")) & (F.col("slice") == F.col("at")))
    sent = sent.withColumn("sent", F.col("sent") + F.col("start"))
    passes = F.floor((F.col("target") - F.col("sent") + F.col("size") / 2) / F.col("source_size")) + 1
    copies = F.when(F.col("source_size") > 0, F.least(F.greatest(passes, F.lit(0)), F.lit(max_repeats))).otherwise(0).cast("int")
    return sent.select("doc_id", "text_hash", "source", "size", "source_size", "target", "sent", copies.alias("copies"))


def mix_sources(docs: DataFrame, max_repeats: int = 3, seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken, in order of virtual finish time.

    All columns stay; `finish_time` is added and replaces a column of that name.
    """
    plan = schedule(docs, max_repeats, seed, id_col, text_col, source_col).where("copies > 0")
    plan = plan.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("source").alias("from"), "source_size", "target", "sent", "copies")
    plan = plan.dropDuplicates(["id", "hash", "from"])  # rows that repeat a document would multiply in the join
    rows = packed(docs, doc=id_col, text=text_col, source=source_col)
    same = F.col("doc").eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("hash")) & F.col("source").eqNullSafe(F.col("from"))
    copies = rows.join(plan, same).withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    copies = copies.withColumn("finish", (F.col("pass") * F.col("source_size") + F.col("sent")) / F.col("target"))
    mixed = unpacked(copies, docs, {id_col: "doc", text_col: "text", source_col: "source"}, {"finish_time": F.col("finish")})
    return mixed.orderBy("finish_time", id_col)


def mixing_digest(docs: DataFrame) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes."""
    plan = schedule(docs)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
