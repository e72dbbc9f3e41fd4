"""Remove byte passages that occur more than once, however documents are cut.

A byte goes if it lies in a string of 400 bytes that also starts somewhere else.
A full suffix array would sort every position. This index sorts only sampled
ones: of the 200-byte strings inside a 400-byte string, the one with the
smallest hash is its anchor. Equal strings have equal anchors, wherever they
stand, and each anchor answers for a range of neighbouring strings.

The anchors of every batch of documents form a sorted run; runs merge by levels
(`SortedRuns`). Scanning the merged runs beside all anchors gives for each:

* the anchor occurs once: none of its strings repeats;
* it repeats together with its surroundings: all its strings repeat;
* it repeats, but not these surroundings: its strings are told apart in smaller groups.

A smaller group holds the strings that begin at most `width` places apart, at the
same distances from the anchor. What they all share takes the place of the
anchor, and the same three cases hold. In groups of one string none is left open.
Of groups with equal surroundings one goes on too, as others may share only some
of its strings.
Every step only counts hashes, so a passage in many documents is never gathered
in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.llm.levels import SortedRuns, id_ranges
from hrlake.llm.tables import stored
from hrlake.llm.text_bytes import BASE, SLICE_BYTES, SpanHasher, slices, spread

LENGTH = 400
ANCHOR = 200
WIDTHS = (16, 1)  # of the groups into which an anchor's strings are split, one step after another
GROUPS = "row BIGINT, first BIGINT, last BIGINT, lead BIGINT, shared BIGINT, around BIGINT"


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every anchor of a slice: first and last start of its strings, its own start, its hash, hash of its surroundings."""
    hasher = SpanHasher(data)
    reach = LENGTH - ANCHOR + 1
    starts = len(data) - LENGTH + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    count = len(data) - ANCHOR + 1
    ranked = (hasher.sums[ANCHOR:] - hasher.sums[:count]) * hasher.down[:count] * np.uint64(BASE)
    low = np.uint64((1 << int(count).bit_length()) - 1)
    ranked = (ranked ^ (ranked >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53) & ~low | np.arange(count, dtype=np.uint64)
    # Smallest value of every `reach` in a row, from running minima to both sides within blocks.
    blocks = np.full(-(-count // reach) * reach, np.iinfo(np.uint64).max)
    blocks[:count] = ranked
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:starts], ahead[reach - 1 : reach - 1 + starts]) & low).astype(np.int64)
    # Strings that end in the document they start in.
    begins, ends = offsets[:-1], np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    inside = np.zeros(starts + 1, np.int8)
    np.add.at(inside, np.minimum(begins, starts), 1)
    np.add.at(inside, np.minimum(ends, starts), -1)
    chosen[np.cumsum(inside[:starts]) == 0] = -1
    first = np.flatnonzero(np.diff(chosen, prepend=-2))
    last = np.append(first[1:], starts) - 1
    used = chosen[first] >= 0
    first, last = first[used], last[used]
    at = chosen[first]
    return first, last, at, hasher(at, at + ANCHOR), hasher(first, last + LENGTH)


def _group_batch(row: np.ndarray, first: np.ndarray, last: np.ndarray, lead: np.ndarray, shared: np.ndarray, around: np.ndarray) -> pa.RecordBatch:
    columns = [row, first, last, lead, shared.view(np.int64), around.view(np.int64)]
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["row", "first", "last", "lead", "shared", "around"])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for data, offsets in slices(batch.column(1), SLICE_BYTES // 2):
            first, last, at, anchor, around = anchors(data, offsets)
            doc = np.searchsorted(offsets, first, "right") - 1
            rows = batch.column(0).to_numpy()[done + doc]
            done += len(offsets) - 1
            yield _group_batch(rows, first - offsets[doc], last - offsets[doc], at - first, anchor, around)


def _split(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Split the listed groups of strings of each text into groups of at most `width`."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in slices(batch["text"], SLICE_BYTES // 2):
                part = batch.slice(done, len(offsets) - 1)
                done += len(part)
                spans = part["spans"].flatten()
                doc = np.repeat(np.arange(len(part)), part["spans"].value_lengths().to_numpy())
                first, last, lead = (spans.field(name).to_numpy() for name in ("first", "last", "lead"))
                # Groups are numbered by the distance from a string's start to the anchor.
                low = (lead - (last - first)) // width
                counts = lead // width - low + 1
                owner = np.repeat(np.arange(len(first)), counts)
                near = spread(low, counts) * width
                far = np.minimum(near + width - 1, LENGTH - ANCHOR)
                doc, at = doc[owner], (first + lead)[owner]
                begin, end = np.maximum(first[owner], at - far), np.minimum(last[owner], at - near)
                hasher, base = SpanHasher(data), offsets[doc]
                shared = hasher(base + at - near, base + at - far + LENGTH)
                yield _group_batch(part["row"].to_numpy()[doc], begin, end, at - begin, shared, hasher(base + begin, base + end + LENGTH))

    return split


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered bytes out of each text."""
    for batch in batches:
        out = []
        for doc, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"]):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                np.add.at(change, spans.values.field("first").to_numpy(), 1)
                np.add.at(change, spans.values.field("last").to_numpy() + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            out.append((doc, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _counted(groups: DataFrame) -> DataFrame:
    return groups.groupBy("shared", "around").agg(F.count("*").alias("times"), F.min("row").alias("keeper"))


def _repeated(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """The groups whose shared string repeats.

    `same`: their surroundings repeat with it. `open`: the string also has other
    surroundings, and this group stands for all that are equal to it.
    """
    again = stored(counts.groupBy("shared").agg(F.sum("times").alias("all"), F.count("*").alias("forms")).where("all > 1").select("shared", "forms"), "passage-repeats")
    known = counts.join(again, "shared").select("shared", "around", "keeper", (F.col("times") > 1).alias("same"), (F.col("forms") > 1).alias("varied"))
    return stored(groups.join(known, ["shared", "around"]).select("row", "first", "last", "lead", "same", F.expr("varied AND row = keeper").alias("open")), "passage-hits")


def remove_repeated_passages(docs: DataFrame, batches: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the bytes that are left.

    Every occurrence of a repeated passage goes, the first one too. Passages are
    judged on the input, not on what is left. A null text is empty; repeated
    rows are documents of their own and remove each other if long enough.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    found = stored(rows.select("row", "text").mapInArrow(_find, GROUPS), "passage-anchors")
    runs = SortedRuns(docs.sparkSession, ["shared", "around"], {"times": "sum", "keeper": "min"})
    for batch in id_ranges(found, batches, "row"):
        runs.add(_counted(batch))
    hits = _repeated(found, runs.merged())
    repeats = hits.where("same")
    for width in WIDTHS:
        # A set, as rows that are repeated as a whole have the same groups.
        unsure = hits.where("open").groupBy("row").agg(F.collect_set(F.struct("first", "last", "lead")).alias("spans"))
        found = stored(rows.join(unsure, "row").select("row", "text", "spans").mapInArrow(_split(width), GROUPS), "passage-groups")
        hits = _repeated(found, stored(_counted(found), "passage-counts"))
        repeats = repeats.union(hits.where("same"))
    spans = repeats.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY")


def passage_digest(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, a hash of the rest, and the rest as `text`.

    A cut can leave part of a character, which becomes a replacement character in `text`.
    """
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
