"""Fingerprints of documents that estimate how much two texts share.

A fingerprint is a bottom-k sketch: the k smallest hashes among the text's
distinct shingles of five words (A-Z count as a-z). Sketches of parts merge
into the sketch of the whole. A text with fewer than five words has one
shingle; a text without words, or null, has an empty sketch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.text_bytes import shingle_sets

K = 128
SPACE = 2**63  # hashes lie below it


def sketch(text: Column, k: int = K) -> Column:
    """The sketch as an ascending array of longs."""

    @F.arrow_udf("array<bigint>")
    def smallest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.unique(hashes[: 2 * k] >> np.uint64(1))[:k].astype(np.int64) for hashes in shingle_sets(batch)]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return smallest(text)


def as_text(sketched: Column) -> Column:
    """The sketch as a string: hexadecimal hashes joined by full stops."""
    return F.array_join(F.transform(sketched, lambda h: F.hex(h)), ".")


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def merged_by(parts: DataFrame, key: str, sketched: str, k: int = K) -> DataFrame:
    """One sketch per `key` over the sketches of all its parts, however many."""
    hashes = parts.select(F.col(key).alias("key"), F.explode(sketched).alias("hash")).distinct()
    first = hashes.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("hash"))).where(F.col("rank") <= k)
    return first.groupBy(F.col("key").alias(key)).agg(F.array_sort(F.collect_list("hash")).alias(sketched))


def distinct_shingles(sketched: Column, k: int = K) -> Column:
    """The estimated number of distinct shingles; exact below k."""
    return F.when(F.size(sketched) < k, F.size(sketched).cast("double")).otherwise((k - 1) / (F.element_at(sketched, -1) / F.lit(float(SPACE))))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated shared part of all shingles of two texts, 0 to 1; two empty sketches give 1."""
    both = merge(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated part of a's shingles that b has too, 0 to 1; an empty a is contained in anything."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def compare_texts(rows: DataFrame) -> DataFrame:
    """Hold each text against an edited version and against the document that follows.

    Takes doc_id, text, edited_text and next_text.
    """
    sketched = rows.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        sketch(F.col("text")).alias("own"),
        sketch(F.col("edited_text")).alias("edited"),
        sketch(F.col("next_text")).alias("next"),
    )
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )
