"""Deal documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text and by id, so a shard is a random
mix and copies of a text lie side by side. A sample in which long documents are
likelier gives boundaries that cut this order into ranges of about equal bytes.
Ranges are measured exactly, and those that come out too large, as with a text that
has very many copies, are cut again. A shard is a run of neighbouring
ranges. Every range is sorted by a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.tables import packed, stored, unpacked

RANGES_PER_SHARD = 32
BYTES_PER_RANGE = 1 << 30  # at most, on average
SAMPLES_PER_RANGE = 16
BYTES_PER_ROW = 16


def place(text: Column, doc: Column) -> Column:
    """Where a document stands in the order; a null id comes first."""
    return F.struct(F.xxhash64(F.coalesce(text, F.lit(""))).alias("text"), F.coalesce(doc.cast("long"), F.lit(-(2**63))).alias("doc"))


def row_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text and 16 more for the rest of the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + BYTES_PER_ROW).cast("long")


def splitters(rows: DataFrame, bytes_per_range: float, within: list[str]) -> DataFrame:
    """Boundaries between ranges of about equal bytes: the column `place`.

    Takes `place` and `bytes`. Every document is drawn as often as its size asks for,
    a fraction by chance. Sorted, every few draws make a boundary. `within`
    names columns whose values are cut apart from each other.
    """
    chance = F.xxhash64("place", F.lit("draw")) / F.lit(2.0**64) + 0.5
    draws = F.floor(F.col("bytes") * SAMPLES_PER_RANGE / F.lit(float(bytes_per_range)) + chance)
    drawn = F.sum("draws").over(Window.partitionBy(*within).orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    sample = rows.withColumn("draws", draws).where("draws > 0").withColumn("drawn", drawn)
    passed = F.floor(F.col("drawn") / SAMPLES_PER_RANGE) > F.floor((F.col("drawn") - F.col("draws")) / SAMPLES_PER_RANGE)
    return sample.where(passed).select("place")


def with_range(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add `range`, the number of boundaries at or before `place`, found by halving steps."""
    ordered = bounds.agg(F.array_sort(F.collect_set("place")).alias("bounds"))
    steps = F.array(*[F.lit(1 << k) for k in range(24, -1, -1)])

    def halve(at: Column, step: Column) -> Column:
        return F.when(F.get("bounds", at + step - 1) <= F.col("place"), at + step).otherwise(at)

    return rows.withColumn("bounds", ordered.scalar()).withColumn("range", F.aggregate(steps, F.lit(0), halve)).drop("bounds")


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns with `shard`, from 0, and `slot`, the position in the shard.

    Both replace columns of those names. Shards differ by a few percent of their
    size, or by a document where those are larger. Copies of a text share a
    shard, unless a boundary between shards has to cut through very many. Rows
    that repeat both id and text stay together. A null text is empty.
    """
    keys = stored(docs.select(place(docs[text_col], docs[id_col]).alias("place"), row_bytes(docs[text_col]).alias("bytes")), "shard-keys")
    total = keys.agg(F.sum("bytes")).first()[0] or 1
    wanted = total / max(shards * RANGES_PER_SHARD, total / BYTES_PER_RANGE)
    # The first boundaries lie between texts, so copies stay together; only ranges that are too large are cut by id as well.
    coarse = splitters(keys, wanted, []).select(F.struct("place.text", F.lit(-(2**63)).alias("doc")).alias("place"))
    coarse = stored(coarse.distinct(), "shard-bounds")
    first = with_range(keys, coarse)
    large = first.groupBy("range").agg(F.sum("bytes").alias("all")).where(F.col("all") > 2 * wanted).select("range")
    bounds = stored(coarse.union(splitters(first.join(large, "range", "left_semi"), wanted, ["range"])), "shard-bounds")

    # One row per range from here on.
    sizes = with_range(keys, bounds).groupBy("range").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    sizes = sizes.withColumn("shard", F.floor(middle * shards / F.lit(float(total))).cast("int"))
    start = F.coalesce(F.sum("rows").over(before.partitionBy("shard")), F.lit(0))
    sizes = stored(sizes.select("range", "shard", start.alias("start")), "shard-ranges")

    rows = packed(docs, doc=id_col, text=text_col).withColumn("place", place(F.col("text"), F.col("doc")))
    placed = with_range(rows, bounds).withColumn("nth", F.row_number().over(Window.partitionBy("range").orderBy("place")) - 1).join(sizes, "range")
    return unpacked(placed, docs, {id_col: "doc", text_col: "text"}, {"shard": F.col("shard"), "slot": F.col("start") + F.col("nth")})


def sharding_digest(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Per document: its size, a checksum of its text, its shard and its slot there."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "text", row_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    # Shards hold nearly equal bytes; adding a shard would move boundaries everywhere.
    return shard_documents(rows, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
