"""Mine hard negatives: for each anchor and similar row of its own label, rows of other labels that come close.

Scores are inner products of vectors scaled to integers. All anchors meet all
rows in blocks: anchors and rows are packed into matrices, and a task multiplies
one with the other. It passes on only the few scores of a block that can count.

What is passed on is sorted by anchor, falling score and id, in one shuffle. A
reader then goes through it once. A positive opens a window of scores further
down; rows of other labels that fall into an open window are its negatives. The
reader holds an anchor's open windows and nothing else of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.tables import stored
from hrlake.llm.vectors import integer_rows, longest, usable

ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 256
SLOTS = 64  # anchors are sent to so many groups of row blocks
ANCHORS_PER_GROUP = 200_000
MOST = 2**24  # products of up to 32,768 such numbers add up within 64 bits
BLOCK = "ids BINARY, labels BINARY, vectors BINARY, windows BINARY"
SCORES = "anchor BIGINT, score BIGINT, id BIGINT"


def blocks(rows: DataFrame, width: int, scale: int, size: int) -> DataFrame:
    """Pack id, label, vector and, if there, the windows of the rows into blocks of up to `size`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, size) for at in range(0, len(batch), size)):
                arrays = [part["id"].to_numpy(), part["label"].to_numpy(), integer_rows(part["vector"], scale, width, MOST).astype(np.int32)]
                windows = part["windows"].flatten().to_numpy() if "windows" in part.schema.names else np.zeros(0)
                yield pa.record_batch([pa.array([a.tobytes()], pa.binary()) for a in (*arrays, windows)], ["ids", "labels", "vectors", "windows"])

    return rows.mapInArrow(pack, BLOCK)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of `a` with all of `b`; in floating point where that is exact."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def first(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n highest scores with their ids; the smaller id comes first in a tie."""
    if len(scores) > n:
        near = scores >= np.partition(scores, -n)[-n]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:n]
    return scores[order], ids[order]


Choose = Callable[[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def meet(anchors: DataFrame, rows: DataFrame, width: int, choose: Choose) -> DataFrame:
    """Multiply every block of anchors with every block of rows and keep what `choose` returns.

    `choose` gets an anchor's id and windows, its scores with a block's rows,
    their ids and whether they have its label.
    """
    groups = 1 + anchors.count() * ANCHORS_PER_BLOCK // ANCHORS_PER_GROUP
    def spread_over(n: int) -> Column:
        return F.pmod(F.xxhash64("ids"), F.lit(n))

    def repeated_in(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    sent = anchors.select(F.struct("ids", "labels", "vectors", "windows").alias("a"), spread_over(groups).alias("group"), repeated_in(SLOTS).alias("slot"))
    dealt = rows.select(F.struct("ids", "labels", "vectors").alias("r"), spread_over(SLOTS).alias("slot"), repeated_in(groups).alias("group"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, r in zip(batch["a"], batch["r"]):
                anchor_ids, labels, ids, row_labels = (np.frombuffer(x[name].as_buffer(), np.int64) for x in (a, r) for name in ("ids", "labels"))
                windows = np.frombuffer(a["windows"].as_buffer(), np.int64).reshape(len(anchor_ids), -1)
                scores = products(*(np.frombuffer(x["vectors"].as_buffer(), np.int32).reshape(-1, width) for x in (a, r)))
                found = [(anchor, *kept) for anchor, label, own, window in zip(anchor_ids, labels, scores, windows) for kept in choose(anchor, window, own, ids, row_labels == label)]
                if found:
                    columns = np.repeat([f[0] for f in found], [len(f[1]) for f in found]), *(np.concatenate([f[k] for f in found]).astype(np.int64) for k in (1, 2))
                    yield pa.record_batch([pa.array(c) for c in columns], ["anchor", "score", "id"])

    return dealt.join(sent.hint("merge"), ["slot", "group"]).select("a", "r").mapInArrow(score, SCORES)


def in_order(scores: DataFrame, read: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Sort by anchor, falling score, positives first, and id, and pass each task's rows through `read`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = read(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        names = [part.split()[0] for part in schema.split(", ")]
        while held := list(islice(rows, 10_000)):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*held)], names)

    return scores.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), F.desc("positive"), "id").mapInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its first `positives` rows of the same label, the first `negatives` others in reach.

    Rows come in the order of their score with the anchor, ties by id. A row of
    another label is in reach if its score lies between `least` and `most`
    percent of the positive's. Columns: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or a null or non-finite component, take no
    part. Shorter vectors are filled up with zeros. Rows that repeat an id are
    rows of their own, but never partners of that id; as an anchor, the one with
    the smallest label hash and vector counts.
    """
    usual = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col)))
    columns = F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).alias("vector")
    width = max(longest(usual, vector_col), 1)
    rows = stored(blocks(usual.select(*columns), width, scale, ROWS_PER_BLOCK), "negatives-rows")
    anchors = usual.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    anchors = stored(anchors, "negatives-anchors")

    def closest(anchor, window, scores, ids, same):
        same = same & (ids != anchor)
        yield first(scores[same], ids[same], positives)

    def take(rows):
        last, taken = None, 0
        for anchor, score, id, _ in rows:
            last, taken = anchor, taken + 1 if anchor == last else 1
            if taken <= positives:
                yield anchor, score, id

    scored = meet(stored(blocks(anchors, width, scale, ANCHORS_PER_BLOCK), "negatives-blocks"), rows, width, closest)
    chosen = stored(in_order(scored.withColumn("positive", F.lit(1)), take, SCORES), "negatives-positives")

    # A window is the lowest and highest score in reach of a positive; nothing is in reach of one below 0.
    window = F.expr(f"array((score * {least} + 99) div 100, score * {most} div 100)")
    windows = chosen.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.flatten(F.collect_list(window)).alias("found"))
    unused = F.array_repeat(F.array(F.lit(1).cast("long"), F.lit(0).cast("long")), F.lit(positives) - (F.size("found") / 2).cast("int"))
    opened = anchors.join(windows, "id").withColumn("windows", F.concat("found", F.flatten(unused))).drop("found")

    def within(anchor, window, scores, ids, same):
        kept = []
        for low, high in np.unique(window.reshape(-1, 2), axis=0):
            near = np.flatnonzero((scores >= low) & (scores <= high) & ~same) if low <= high else []
            if len(near):
                kept.append(np.stack(first(scores[near].astype(np.int64), ids[near], negatives)))
        if kept:
            yield tuple(np.unique(np.concatenate(kept, 1), axis=1))

    def read(rows):
        last, windows = None, []  # each window: positive id and score, negatives so far
        for anchor, score, id, positive in rows:
            if anchor != last:
                last, windows = anchor, []
            if positive:
                windows.append([id, score, 0])
                continue
            windows = [w for w in windows if w[2] < negatives and least * w[1] <= 100 * score]
            for window in windows:
                if 100 * score <= most * window[1]:
                    window[2] += 1
                    yield anchor, window[0], window[2], id, window[1], score

    near = meet(stored(blocks(opened, width, scale, ANCHORS_PER_BLOCK), "negatives-windows"), rows, width, within).withColumn("positive", F.lit(0))
    names = "anchor_id BIGINT, positive_id BIGINT, rank BIGINT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT"
    return in_order(near.union(chosen.withColumn("positive", F.lit(1))), read, names).withColumn("rank", F.col("rank").cast("int"))
