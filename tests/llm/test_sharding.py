"""Sharding on small documents made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from hrlake.llm.sharding import BYTES_PER_ROW, shard_documents, sharding_digest

SCHEMA = "doc_id BIGINT, text STRING, shard STRING, rest INT"


def test_shards_are_near_equal_and_gapless(spark):
    # A third of the rows are copies of one text.
    texts = [None, "", "", *["the same text " * 30] * 1000, *[f"text {i} " * (i % 97) for i in range(2000)], "very long " * 1500]
    rows = [(i, text, "clash", i) for i, text in enumerate(texts)] + [(None, "no id", "clash", 0), (5, "twice", "clash", 0), (5, "twice", "clash", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = shard_documents(docs.repartition(7), 10).collect()
    assert sorted((r.doc_id or -1, r.text or "", r.rest) for r in got) == sorted((r[0] or -1, r[1] or "", r[3]) for r in rows)
    slots, sizes, shards = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + BYTES_PER_ROW
        shards[r.text].add(r.shard)
    assert set(slots) == set(range(10)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 10
    assert len(shards["the same text " * 30]) > 1 and sum(len(s) > 1 for s in shards.values()) <= 9
    again = shard_documents(docs.repartition(3), 10).collect()
    assert {(r.doc_id, r.text, r.shard) for r in again} == {(r.doc_id, r.text, r.shard) for r in got}


def test_few_documents(spark):
    docs = spark.createDataFrame([(1, "a", None, 0), (2, None, None, 0)], SCHEMA)
    assert sorted((r.doc_id, r.size, r.text_crc32, r.slot, r.grown_shard) for r in sharding_digest(docs).collect()) == [(1, 17, 0xE8B7BE43, 0, None), (2, 16, 0, 0, None)]
    assert shard_documents(docs.limit(0)).count() == 0
