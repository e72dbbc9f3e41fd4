"""Vector codes and hard negatives against brute force, on small vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hrlake.llm import hard_negatives, vector_codes

SCHEMA = "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>, error STRING, slot INT"
INF, NAN = float("inf"), float("nan")


@pytest.fixture(scope="module")
def rows():
    random = np.random.RandomState(3)
    centres = random.normal(size=(4, 24))
    near = [(i * 5, i % 4, [float(np.float32(x)) for x in centres[i % 4] + random.normal(size=24) * (0.2 + i % 3)]) for i in range(150)]
    odd = [(1001, 1, None), (1002, 1, [1.0] * 23 + [None]), (1003, 1, [NAN] + [1.0] * 23), (1004, 1, [-INF] + [1.0] * 23), (1005, None, [0.5] * 24), (1006, 2, [0.0] * 24), (1010, 2, [0.0] * 24)]
    twins = [(2000 + i, i % 2, near[0][2]) for i in range(6)]  # ties
    return [*near, *odd, *twins]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def finite(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def test_codes(vectors, rows, nothing):
    usual = sorted((r for r in rows if finite(r[2])), key=lambda r: r[0])
    whole = np.array([[math.floor(4096 * x) for x in r[2]] for r in usual]).reshape(len(usual), 8, 3)
    books = whole[:16].transpose(1, 0, 2).copy()

    def distances():
        return ((whole[:, :, None] - books[None]) ** 2).sum(-1)

    for _ in range(6):
        chosen = distances().argmin(-1)
        for p in range(8):
            for e in set(chosen[:, p]):
                books[p, e] = whole[chosen[:, p] == e, p].sum(0) // (chosen[:, p] == e).sum()
    found = vector_codes.learn_codebooks(vectors)
    assert (found == books).all()
    coded = vector_codes.encode_vectors(vectors, found)
    assert set(coded.columns) == {*vectors.columns, "code"}
    assert {r.vec_id: (tuple(r.code), r.error) for r in coded.collect()} == {r[0]: (tuple(d.argmin(-1)), d.min(-1).sum()) for r, d in zip(usual, distances())}
    digest = vector_codes.codes_digest(vectors).collect()
    errors = {r.vec_id: r.error for r in digest}
    assert all(r.label_error == sum(errors[i] for i, label, v in rows if label == next(x[1] for x in rows if x[0] == r.vec_id) and finite(v)) for r in digest)
    assert vector_codes.codes_digest(nothing).count() == 0


@pytest.mark.parametrize("width", [1, 3, 8, 13])
def test_nearest_entry_is_exact(width):
    random = np.random.RandomState(width)
    points, entries = random.randint(-50, 50, (500, width)), random.randint(-50, 50, (16, width))
    entries[9] = entries[2]
    distances = ((points[:, None] - entries[None]) ** 2).sum(-1)
    code, error = vector_codes.nearest(points, entries)
    assert (code == distances.argmin(1)).all() and (error == distances.min(1)).all()


def test_short_vectors_and_huge_numbers(spark):
    two = spark.createDataFrame([(1, [1.0] * 8), (2, [1.0] * 5), (3, [])], "vec_id long, embedding array<float>")
    books = vector_codes.learn_codebooks(two, entries=3)
    got = {r.vec_id: vector_codes.decode_vector(r.code, books).tolist() for r in vector_codes.encode_vectors(two, books).collect()}
    assert got == {1: [1.0] * 8, 2: [1.0] * 5 + [0.0] * 3, 3: [0.0] * 8}
    with pytest.raises(Exception, match="too large for exact sums"):
        vector_codes.learn_codebooks(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<float>"))


def test_hard_negatives(vectors, rows, nothing, monkeypatch):
    usual = [(i, label, np.array([math.floor(256 * x) for x in v])) for i, label, v in rows if label is not None and finite(v)]
    want = set()
    for anchor, label, vector in usual:
        if anchor % 10:
            continue
        others = sorted((-int(v @ vector), i, other) for i, other, v in usual if i != anchor)
        for minus, positive, _ in [o for o in others if o[2] == label][:5]:
            near = [o for o in others if o[2] != label and 50 * -minus <= 100 * -o[0] <= 95 * -minus][:3]
            want |= {(anchor, positive, k, i, -minus, -n) for k, (n, i, _) in enumerate(near, 1)}
    is_anchor = F.col("vec_id") % 10 == 0
    assert set(map(tuple, hard_negatives.mine_hard_negatives(vectors, is_anchor).collect())) == want
    # The same with blocks of a few rows and several groups of anchors.
    for name, value in {"ROWS_PER_BLOCK": 7, "ANCHORS_PER_BLOCK": 3, "ANCHORS_PER_GROUP": 10}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    assert set(map(tuple, hard_negatives.mine_hard_negatives(vectors, is_anchor).collect())) == want
    assert hard_negatives.mine_hard_negatives(nothing, is_anchor).count() == 0


def test_products_of_large_numbers_are_exact():
    for most in (100, 2**20, 2**24):
        a, b = np.full((1, 3), most), np.array([[most, -most, 1]])
        assert int(hard_negatives.products(a, b)[0, 0]) == most


def test_long_results_keep_every_row(spark):
    scores = spark.range(25_000).selectExpr("7L AS anchor", "id % 100 AS score", "id", "0 AS positive")
    kept = hard_negatives.in_order(scores, lambda rows: (row[:3] for row in rows), hard_negatives.SCORES)
    assert kept.agg(F.count("id"), F.count_distinct("id")).first() == (25_000, 25_000)
