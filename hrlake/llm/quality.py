"""Quality rules: counts with fixed limits, then a classifier trained on labelled documents.

The classifier is a logistic regression over hashed words, word pairs and byte
4-grams. It learns from a bounded sample of the labelled documents, both
classes alike, and its score becomes a probability by a second fit on documents
that it has not seen, weighted as the classes stand among all labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.text_bytes import BLANK, SpanHasher, mixed, shingles, slices, spread, word_spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BITS = 16  # hashed features of each kind
KINDS = 3
SCALE = 40.0
UNIT = 2.0**-24
MAX_TRAINING_ROWS = 6000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.3

STATS = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT"
Model = tuple[np.ndarray, float, float]  # weights, then slope and offset of the probability


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of `flags` over each document's range."""
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def text_stats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five counts of `STATS` for each document of a slice."""
    starts, ends, firsts = word_spans(data, offsets)
    hasher = SpanHasher(data)
    n_words = np.diff(firsts)
    word_chars = per_document(~BLANK[data] & ((data & 0xC0) != 0x80), offsets)
    # Lines with a word, told apart by document and content.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    line_ends = np.sort(np.concatenate([feeds, offsets[1:]]))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    doc = np.searchsorted(offsets, line_starts, "right") - 1
    first = np.unique(mixed(hasher(line_starts, line_ends) + doc.astype(np.uint64)), return_index=True)[1]
    n_dup_lines = np.bincount(doc, minlength=len(n_words)) - np.bincount(doc[first], minlength=len(n_words))
    # Words in windows of three that come twice or more in their document.
    windows, begins = shingles(hasher(starts, ends), firsts, 3)
    doc = np.repeat(np.arange(len(n_words)), np.diff(begins))
    _, inverse, counts = np.unique(mixed(windows + doc.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[inverse] > 1)
    at = firsts[:-1][doc[again]] + again - begins[:-1][doc[again]]
    covered = np.zeros(len(starts) + 3, bool)
    for k in range(3):
        covered[at + k] = True
    return [n_words, word_chars, per_document(SYMBOLS[data], offsets), n_dup_lines, per_document(covered[: len(starts)], firsts)]


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind: the hashed features of all documents of a slice in order, and where each document's begin."""
    starts, ends, firsts = word_spans(data, offsets)
    words = SpanHasher(data)(starts, ends)
    pairs, begins = shingles(words, firsts, 2)
    wide = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    whole = np.maximum(np.diff(offsets) - 3, 0)  # none runs into the next document
    grams = (wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    grams = grams[spread(offsets[:-1], whole)]
    shift = np.uint64(64 - BITS)
    return [((words >> shift).astype(np.int64), firsts), ((pairs >> shift).astype(np.int64) + (1 << BITS), begins), (grams.astype(np.int64) + (2 << BITS), np.append(0, np.cumsum(whole)))]


def raw_scores(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean weight of each kind of feature, summed and scaled.

    Weights are whole numbers of `UNIT`, so a sum doesn't depend on what stands beside it.
    """
    return sum(SCALE * UNIT * per_document(weights[found], at) / np.maximum(np.diff(at), 1) for found, at in features(data, offsets))


def train(texts: pa.Array, good: np.ndarray, share_good: float, epochs: int = 12, rate: float = 0.5) -> Model:
    """Fit weights on two thirds of the rows and the probability on the rest."""
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for data, offsets in slices(texts):
        kinds = features(data, offsets)
        for i in range(len(offsets) - 1):
            parts = [np.unique(found[at[i] : at[i + 1]], return_counts=True) for found, at in kinds]
            rows.append((np.concatenate([p[0] for p in parts]).astype(np.int32), np.concatenate([SCALE * p[1] / max(p[1].sum(), 1) for p in parts]).astype(np.float32)))
    weights, seen = np.zeros(KINDS << BITS), np.full(KINDS << BITS, 1e-6)
    learn, rest = [i for i in range(len(rows)) if i % 3], list(range(0, len(rows), 3))
    order = np.random.RandomState(1)
    for _ in range(epochs):
        for batch in np.array_split(order.permutation(learn), max(1, len(learn) // 64)):
            index = np.concatenate([rows[i][0] for i in batch])
            value = np.concatenate([rows[i][1] for i in batch])
            ends = np.cumsum([len(rows[i][0]) for i in batch])
            margin = np.diff(np.append(0, np.cumsum(weights[index] * value))[np.append(0, ends)])
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good[batch]
            touched, place = np.unique(index, return_inverse=True)
            slope = np.bincount(place, np.repeat(error, np.diff(np.append(0, ends))) * value) / len(batch) + 1e-5 * weights[touched]
            seen[touched] += slope**2
            weights[touched] -= rate * 0.1 * slope / np.sqrt(seen[touched])
    score = np.array([weights[rows[i][0]] @ rows[i][1] for i in rest])
    held = good[rest]
    weight = np.where(held, share_good / max(held.mean(), 1e-9), (1 - share_good) / max(1 - held.mean(), 1e-9))
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps on two parameters, held back by a small prior
        p = 1 / (1 + np.exp(-np.clip(a * score + b, -30, 30)))
        bend = weight * p * (1 - p)
        grad = np.array([np.sum(weight * (p - held) * score) + 0.1 * (a - 1), np.sum(weight * (p - held)) + 0.1 * b])
        step = np.linalg.solve([[np.sum(bend * score**2) + 0.1, np.sum(bend * score)], [np.sum(bend * score), np.sum(bend) + 0.1]], grad)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return np.rint(weights / UNIT).astype(np.int64), float(a), float(b)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model | None:
    """Train on at most `max_rows` labelled documents, half of each class.

    `labels` has doc_id and quality (1 good, 0 bad; null is ignored). Without
    both classes there is no model. One task trains on the bounded sample; only
    the weights come back.
    """
    labels = labels.select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good")).where("good is not null and labelled is not null")
    counts = {r.good: r["count"] for r in labels.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    halves = [labels.where(F.col("good") == c).orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows // 2) for c in (True, False)]
    chosen = F.broadcast(halves[0].union(halves[1]))  # at most max_rows ids
    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "good")
    share = counts[True] / sum(counts.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        rows = pa.Table.from_batches(held) if held else None
        good = rows["good"].to_numpy() if rows else np.zeros(0, bool)
        if good.any() and not good.all() and len(good) >= 12:
            weights, a, b = train(rows["text"], good.astype(float), share)
            yield pa.record_batch([pa.array([weights.tobytes()]), pa.array([a]), pa.array([b])], ["weights", "a", "b"])

    found = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "good").mapInArrow(run, "weights BINARY, a DOUBLE, b DOUBLE").collect()
    return (np.frombuffer(found[0].weights, np.int64), found[0].a, found[0].b) if found else None


def judge(docs: DataFrame, model: Model | None) -> Column:
    """A struct of `STATS` and probability (of good quality; 1 without a model) for each row's text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<{STATS.replace(' BIGINT', ':bigint')},probability:double>")
    def stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.zeros((0, 6))]
            for data, offsets in slices(batch):
                columns = text_stats(data, offsets)
                if shared.value is None:
                    chance = np.ones(len(offsets) - 1)
                else:
                    weights, a, b = shared.value
                    chance = 1 / (1 + np.exp(-np.clip(a * raw_scores(weights, data, offsets) + b, -30, 30)))
                found.append(np.stack([*columns, chance], 1))
            table = np.concatenate(found)
            names = [part.split()[0] for part in STATS.split(", ")]
            yield pa.StructArray.from_arrays([*[pa.array(table[:, i].astype(np.int64)) for i in range(5)], pa.array(table[:, 5])], [*names, "probability"])

    return stats(docs["text"])


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of `docs` and the struct `quality`: the counts, probability, base_failed and kept.

    A document fails the base rules with fewer than 50 words, or when over half
    of its words lie in repeated windows of three. Others are kept unless the
    classifier gives good quality a probability under 0.3. A null text has no
    words. A column named quality is replaced.
    """
    judged = docs.withColumn("quality", judge(docs, fit(docs, labels)))
    q = F.col("quality")
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    return judged.withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & (q["probability"] >= MIN_PROBABILITY)))


def quality_digest(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the counts, whether the base rules failed it and whether it is kept."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    return apply_rules(docs.select("doc_id", "text"), labels).select("doc_id", *[F.col("quality")[c].alias(c) for c in columns])
