"""Compress vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

A vector is scaled to integers and cut into equal parts. Each part position has
a codebook, which starts as that part of the vectors with the smallest ids and
moves to the means of the parts assigned to it. All arithmetic is on integers,
so any number of tasks gives the same codes.

The nearest entry is found after a Walsh-Hadamard transform, which multiplies
every squared distance by the same factor. It gathers most of a difference in
the coefficients with few sign changes. Adding up squared differences in that
order rules out most entries after a few coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.llm.tables import stored
from hrlake.llm.vectors import integer_rows, longest, usable

MOST = 2**22  # squared differences of up to 65,536 such numbers add up within 64 bits


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, filled up with zeros to a power of two, fewest sign changes first."""
    width = 1 << max(rows.shape[1] - 1, 0).bit_length()

    def transform(x: np.ndarray) -> np.ndarray:
        for step in (1 << k for k in range(width.bit_length() - 1)):
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
        return x

    signs = transform(np.eye(width, dtype=np.int64))
    order = np.argsort(np.count_nonzero(np.diff(signs, axis=0), axis=0))
    return transform(np.pad(rows, ((0, 0), (0, width - rows.shape[1]))))[:, order]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; the lower number wins a tie.

    The distance to a likely entry is added up in full. Others are given up as
    soon as their sum so far lies above it.
    """
    points, entries = hadamard(points), hadamard(entries)
    sums = (points[:, :1] - entries[:, 0]) ** 2
    limit = ((points - entries[sums.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for k in range(1, points.shape[1]):
        sums = sums + (points[row, k] - entries[entry, k]) ** 2
        left = sums <= limit[row]
        row, entry, sums = row[left], entry[left], sums[left]
    order = np.lexsort((entry, sums, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return entry[first], sums[first] // points.shape[1]


def part_rows(vectors: pa.Array, books: np.ndarray, scale: int) -> Iterator[np.ndarray]:
    """The vectors' parts, position by position."""
    parts, _, width = books.shape
    rows = integer_rows(vectors, scale, parts * width, MOST)
    return (rows[:, p * width : (p + 1) * width] for p in range(parts))


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks as an array of (part, entry, position); without usable vectors there are no entries.

    Vectors that are null or hold a null or non-finite component don't count.
    Shorter vectors are filled up with zeros. Of equal ids, the smaller vector
    comes first. Every round reads all vectors; tasks return only sums.
    """
    vectors = vectors.where(usable(F.col(vector_col))).select(id_col, F.col(vector_col).alias("vector"))
    width = -(-longest(vectors, "vector") // parts)
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = integer_rows(first, scale, parts * width, MOST).reshape(len(first), parts, width).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for p, rows in enumerate(part_rows(batch["vector"], books, scale)):
                code, _ = nearest(rows, books[p])
                np.add.at(total[p], code, rows)
                count[p] += np.bincount(code, minlength=len(count[p]))
        part, entry = np.nonzero(count)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    for _ in range(rounds if books.size else 0):
        found = vectors.select("vector").mapInArrow(sums, "part BIGINT, entry BIGINT, n BIGINT, total ARRAY<BIGINT>")
        added = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(width)])
        books = books.copy()
        for part, entry, n, *total in added.collect():  # one row per entry
            books[part, entry] = [t // n for t in total]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 4096, vector_col: str = "embedding") -> DataFrame:
    """The rows with a usable vector, and `code` and `error`, which replace columns of those names.

    `code` holds a byte per part, the entry's number; `error` is the squared
    distance between the scaled vector and the entries, summed over all parts.
    """

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [nearest(rows, books[p]) for p, rows in enumerate(part_rows(batch, books, scale))]
            codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
            yield pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(error for _, error in found))], ["code", "error"])

    if not books.size:
        return vectors.where("false").withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")})
    kept = vectors.where(usable(F.col(vector_col)))
    names = [f"c{i}" for i in range(len(kept.columns))]
    coded = kept.toDF(*names).withColumn("coded", encode(F.col(names[kept.columns.index(vector_col)])))
    old = [F.col(n).alias(c) for n, c in zip(names, kept.columns) if c.lower() not in ("code", "error")]
    return coded.select(*old, "coded.code", "coded.error")


def decode_vector(code: bytes, books: np.ndarray, scale: int = 4096) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, code)]) / scale


def codes_digest(vectors: DataFrame) -> DataFrame:
    """Per usable vector: its code in hexadecimal, its error, the error of all vectors of its label, and a hash of the codebooks."""
    vectors = vectors.select("vec_id", "label", "embedding")
    books = learn_codebooks(vectors)
    coded = stored(encode_vectors(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    spelled = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(spelled).alias("codebooks_sha256"))
