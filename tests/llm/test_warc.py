"""WARC files: whole round trips, repeated payloads and payloads that hold record lines."""

from __future__ import annotations

import hashlib

import pytest

from hrlake.llm import warc
from hrlake.runtime import fresh_folder

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def nested(n: int) -> str:
    """Made up for the test: a payload that looks like whole records of its own."""
    return "".join(f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{900 + i}>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" for i in range(n))


def expected(rows):
    groups = {}
    for page, _, html in rows:
        groups.setdefault(html or "", []).append(page)
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        owner = max(groups[html or ""])
        revisit = len(data) >= 1000 and page != owner
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", owner if revisit else None))
    return sorted(out)


def test_round_trip_with_forged_records(spark):
    long = "é" * 700
    rows = [(1, "a", nested(3)), (2, None, None), (3, "x\r\ny", ""), (4, "b", long), (5, "c", long), (6, "d", "short"), (7, "e", "short"), (8, "f", "WARC/1.0\r\n"), (9, "g", "tail\r\n\r\n"), (10, "h", nested(40) + long), (11, "i", "WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\n"), (12, "j", long)]
    got = warc.warc_digest(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_small_splits_and_many_nested_payloads(spark):
    rows = [(i, f"u{i}", nested(i % 4) + "x" * (i * 37 % 1500)) for i in range(300)]
    path = fresh_folder(spark, "warc-test")
    warc.write_pages(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        read = warc.read_records(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(int(r.record_id[10:-1]) for r in read) == list(range(300))
    assert all(r.stored_digest in (None, r.payload_digest) for r in read if r.type == "response")
    assert sum(r.stored_digest is not None for r in read) >= 70


def test_payloads_come_back_as_stored(spark, tmp_path):
    long = "é" * 700
    rows = [(1, "a", nested(3)), (2, "b", None), (3, "c", long), (4, "d", long), (5, "e", nested(2) + long), (6, "f", "kept")]
    path = fresh_folder(spark, "warc-test")
    warc.write_pages(spark.createDataFrame(rows, SCHEMA).coalesce(1), path)
    read = warc.with_referred(warc.with_payloads(spark, path), "payload").collect()
    assert {int(r.record_id[10:-1]): bytes(r.payload) for r in read} == {page: (html or "").encode() for page, _, html in rows}
    # Corrupted for the test: a payload whose bytes change while its length stays.
    data = b"".join(bytes(r.value) for r in spark.read.format("binaryFile").load(f"{path}/*.txt").selectExpr("content AS value").collect())
    (tmp_path / "changed.warc").write_bytes(data.replace(b"kept", b"lost"))
    changed = {r.url: r for r in warc.read_records(spark, str(tmp_path)).collect()}
    assert changed["f"].stored_digest == hashlib.sha1(b"lost").hexdigest() != changed["f"].payload_digest
    assert changed["a"].stored_digest == changed["a"].payload_digest


def test_empty_table(spark):
    assert warc.warc_digest(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_pages(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet")
    rows = [tuple(r) for r in pages.select("page_id", "url", "html").collect()]
    assert sorted(tuple(r) for r in warc.warc_digest(pages).collect()) == expected(rows)
