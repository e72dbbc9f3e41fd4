"""Link documents that share at least three quarters of their word shingles.

A document's set holds its distinct shingles of five words (A-Z count as a-z;
with fewer words, the whole sequence is one). Two documents link when the
intersection makes up 75% of the union.

1. Equal sets are one class, so any number of exact copies costs one entry.
2. Every class becomes a point: its shingles are hashed into 2048 groups, and the
   coordinates are the groups' counts. The sum of the smaller coordinates of two
   points bounds the intersection from above. As that sum is half of what both
   sizes leave after the differences, one bit of each count is enough: where the
   bits differ, the counts differ by at least one.
3. Classes are brought together by keys from minimum hashes. Two that reach the
   threshold share one of the keys but for a chance below one in ten million.
4. Under each key every class is held against the smallest one, then those left
   over against random members of the main group there. Only what is still not
   joined is compared with all others under its keys. So a large group of near
   copies costs a few comparisons for each member, not one for each pair.
5. Pairs that the bound leaves are verified on their whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from hrlake.llm.components import components
from hrlake.llm.tables import packed, stored, unpacked
from hrlake.llm.text_bytes import BASE, mixed, shingle_sets

PERCENT = 75
GROUPS = 2048
BANDS, ROWS = 43, 4
MOST_VALUES = 1 << 20  # hash values held at once
_seeds = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(BASE))
FLIPS, FACTORS = _seeds[: BANDS * ROWS], _seeds[BANDS * ROWS :] | np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of minimum hashes of a non-empty set."""
    step = max(1, MOST_VALUES // len(FLIPS))
    least = np.full(len(FLIPS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), step):
        least = np.minimum(least, ((shingles[at : at + step, None] ^ FLIPS) * FACTORS).min(axis=0))
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in mixed(least).reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(BASE) + column)
    return keys.view(np.int64)


def _points(text: Column) -> Column:
    """Size, 128-bit digest, odd group counts as bits, and band keys of each text's set; no keys for an empty set."""

    @F.arrow_udf("struct<n:bigint,digest:binary,odd:array<bigint>,keys:array<bigint>>")
    def points(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, digests, odd, keys = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for found in shingle_sets(batch):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                counts = np.bincount((found % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                odd.append(np.packbits((counts % 2).astype(bool), bitorder="little").view(np.int64))
                if len(found):
                    keys.append(band_keys(found))
            ends = np.append(0, np.cumsum(np.array(sizes, np.int64) > 0) * BANDS)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))
            bits = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * (GROUPS // 64), pa.int32()), pa.array(np.concatenate(odd)))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), bits, lists], ["n", "digest", "odd", "keys"])

    return points(text)


def _sets(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.uint64), *shingle_sets(texts)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([len(f) for f in found]), pa.int32()), pa.array(np.concatenate(found).view(np.int64)))

    return sets(text)


def may_link(n: Column, odd: Column, m: Column, other_odd: Column) -> Column:
    """Whether two points, given by size and odd counts, can belong to sets that reach the threshold."""
    differing = sum(F.bit_count(odd[i].bitwiseXOR(other_odd[i])) for i in range(GROUPS // 64))
    return (100 - PERCENT) * (n + m) >= (100 + PERCENT) * F.greatest(differing.cast("long"), F.abs(n - m))


@F.arrow_udf(BooleanType())
def linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two sets of distinct hashes reach the threshold."""
    out = []
    for x, y in zip(a, b):
        x, y = x.values.to_numpy(), y.values.to_numpy()
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
    return pa.array(out, pa.bool_())


def _verified(pairs: DataFrame, points: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that link."""
    for side in "ab":
        pairs = pairs.join(points.select(F.col("doc").alias(side), F.col("n").alias(f"n_{side}"), F.col("odd").alias(f"odd_{side}")), side)
    close = stored(pairs.where(may_link(*map(F.col, ["n_a", "odd_a", "n_b", "odd_b"]))).select("a", "b"), "near-pairs")
    # Only sets that a pair needs are moved.
    used = close.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = sets.join(used, "doc", "left_semi")
    for side in "ab":
        close = close.join(sets.select(F.col("doc").alias(side), F.col("set").alias(f"set_{side}")), side)
    return close.where(linked("set_a", "set_b")).select("a", "b")


def _open_rows(placed: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows (key, doc, n, root, home) under keys that still hold several components; home is the largest there."""
    at = placed.join(joined, F.col("doc") == F.col("node"), "left").select("key", "doc", "n", F.coalesce("root", "doc").alias("root"))
    groups = at.groupBy("key", "root").agg(F.count("*").alias("size"))
    homes = groups.groupBy("key").agg(F.max_by("root", F.struct("size", "root")).alias("home"), F.count("*").alias("groups")).where("groups > 1")
    return stored(at.join(homes.select("key", "home"), "key"), "near-open")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest id that links lead to.

    A text without words, or null, has no shingles and links with nothing. Ids
    must not be null and should be unique: of rows that repeat an id, one text
    stands for it when it is compared with other documents.
    """
    texts = docs.select(docs[id_col].alias("doc"), docs[text_col].alias("text"))
    sketched = texts.withColumn("p", _points(F.col("text"))).select(F.monotonically_increasing_id().alias("row"), "doc", "p.*")
    sketched = stored(sketched, "near-points")
    # One row per class of equal sets, named by its smallest id.
    classes = sketched.where("n > 0").groupBy("digest").agg(F.min(F.struct("doc", "row")).alias("least"))
    classes = stored(classes.select("digest", F.col("least.doc").alias("root"), F.col("least.row").alias("row")), "near-roots")
    members = stored(sketched.select("doc", "n", "digest").join(classes.drop("row"), "digest", "left").select("doc", "n", F.coalesce("root", "doc").alias("root")), "near-classes")
    named = classes.groupBy("root").agg(F.min("row").alias("row"))
    points = stored(sketched.join(named.select("row"), "row", "left_semi").drop("row"), "near-classes")

    posted = points.select("doc", "n", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    placed = stored(posted.join(shared.select("key", "first"), "key"), "near-keys")
    wanted = placed.select("doc").distinct()
    sets = stored(texts.join(wanted, "doc", "left_semi").dropDuplicates(["doc"]).select("doc", _sets(F.col("text")).alias("set")), "near-sets")
    tried = stored(placed.where("doc > first").select(F.col("first").alias("a"), F.col("doc").alias("b")).distinct(), "near-pairs")
    links = stored(_verified(tried, points, sets), "near-links")

    # What isn't joined to the main group under its keys yet tries a random member of it under each.
    outside = _open_rows(placed, components(links))
    centres = outside.where("root = home").groupBy("key").agg(F.min_by("doc", F.xxhash64("doc", "key")).alias("centre"))
    second = outside.where("root <> home").join(centres, "key").select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()
    second = stored(second.join(tried, ["a", "b"], "left_anti"), "near-pairs")
    links = stored(links.union(_verified(second, points, sets)), "near-links")
    joined = components(links)

    # The few that are left meet all others under their keys. Shingles that no other
    # document there has can't be shared, which rules most of these pairs out at once.
    outside = _open_rows(placed, joined)
    seen = sets.join(outside.select("doc").distinct(), "doc", "left_semi").select("doc", F.explode("set").alias("shingle"))
    single = seen.groupBy("shingle").agg(F.min("doc").alias("doc"), F.count("*").alias("times")).where("times = 1")
    own = single.groupBy(F.col("doc").alias("owner")).agg(F.count("*").alias("own"))
    outside = outside.join(own, F.col("doc") == F.col("owner"), "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
    outside = stored(outside.where(100 * F.col("common") >= PERCENT * F.col("n")).join(points.select("doc", "odd"), "doc"), "near-open")
    others = outside.select("key", F.col("doc").alias("other"), F.col("n").alias("m"), F.col("common").alias("other_common"), F.col("odd").alias("other_odd"), F.col("root").alias("other_root"))
    most = F.least("common", "other_common")
    apart = (100 * most >= PERCENT * (F.col("n") + F.col("m") - most)) & (F.col("root") != F.col("other_root"))
    near = may_link(*map(F.col, ["n", "odd", "m", "other_odd"]))
    third = outside.where("root <> home").join(others, "key").where(apart & near).select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()
    third = stored(third.join(tried.union(second), ["a", "b"], "left_anti"), "near-pairs")
    if not third.isEmpty():
        joined = components(links.union(_verified(third, points, sets)))
    found = members.join(joined.withColumnRenamed("root", "top"), F.col("root") == F.col("node"), "left")
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("top", "root").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose id is the smallest of their component, with all columns; rows without an id all stay."""
    linked_ids = link_documents(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    dropped = linked_ids.where("doc_id <> component_id").select("doc_id").distinct()
    rows = packed(docs, doc=id_col, text=text_col).join(dropped, F.col("doc") == F.col("doc_id"), "left_anti")
    return unpacked(rows, docs, {id_col: "doc", text_col: "text"}, {})
