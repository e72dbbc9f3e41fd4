"""Upload records: field splitting, validation, verdicts, file rebuilds and parsing.

Records here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hrlake.functions.csv_record import field_value, raw_fields, record_body
from hrlake.operators import uploads
from hrlake.schemas import LANDING_FIELDS, landing_schema, required_check
from hrlake.sources.csv_files import read_typed_csv
from hrlake.sources.landing import read_upload_records
from hrlake.sources.upload_files import upload_folder, write_upload_files
from tests.helpers import rows_of

RECORD_SCHEMA = "upload_id bigint, object string, uploaded_at timestamp, file_name string, record_no bigint, record string"
T0 = dt.datetime(2021, 1, 4, 8, 0)


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def split(spark, records):
    df = spark.createDataFrame([(r,) for r in records], "record string")
    out = df.select(F.transform(raw_fields(record_body(F.col("record"))), field_value).alias("v")).collect()
    return [list(r.v) for r in out]


def python_split(record):
    body = record.lstrip("\ufeff")
    if body.endswith("\r\n"):
        body = body[:-2]
    elif body.endswith("\n"):
        body = body[:-1]
    return next(csv.reader(io.StringIO(body, newline=""), quotechar='"', doublequote=True, strict=True))


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\nÉ\t1-')), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=5), min_size=1, max_size=8), st.booleans())
def test_split_matches_python_csv(spark, rows, crlf):
    records = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="\r\n" if crlf else "\n").writerow(fields)
        records.append(buf.getvalue())
    got = split(spark, records)
    for record, fields, values in zip(records, rows, got):
        # Python writes an empty string unquoted, where CSV means NULL.
        expected = [None if (f == "" and not python_field_quoted(record, i)) else f for i, f in enumerate(python_split(record))]
        assert values == expected, record
        assert len(values) == len(fields)


def python_field_quoted(record, index):
    body = record.rstrip("\r\n")
    raw = []
    cur, quoted, in_q, i = "", False, False, 0
    while i < len(body):
        c = body[i]
        if in_q:
            if c == '"' and i + 1 < len(body) and body[i + 1] == '"':
                i += 1
            elif c == '"':
                in_q = False
        elif c == '"':
            in_q, quoted = True, True
        elif c == ",":
            raw.append(quoted)
            cur, quoted = "", False
        i += 1
    raw.append(quoted)
    return raw[index]


def test_split_edge_cases(spark):
    assert split(spark, ['1,"a\nb"\n', '2,"say ""hi"", ok"\r\n', '3,""\n', "4,\n", ",x\n", "\ufeff5,z\n", "\n"]) == [
        ["1", "a\nb"],
        ["2", 'say "hi", ok'],
        ["3", ""],
        ["4", None],
        [None, "x"],
        ["5", "z"],
        [None],
    ]


def test_validation_reasons(spark):
    rows = [
        (1, "departments", T0, "d.csv", 1, "id,department\n"),
        (1, "departments", T0, "d.csv", 2, "1,a,b\n"),
        (1, "departments", T0, "d.csv", 3, ",x\n"),
        (1, "departments", T0, "d.csv", 4, "2\n"),
        (1, "departments", T0, "d.csv", 5, "3,fine\n"),
        (1, "departments", T0, "d.csv", 5, "3,fine\n"),
        (2, "hired_employees", T0, "h.csv", 1, "1,A,2021-01-01T00:00:00Z,x,1\n"),
        (2, "hired_employees", T0, "h.csv", 2, "99999999999999999999,A,,1,1\n"),
        (2, "hired_employees", T0, "h.csv", 3, "+4,A,,,\r\n"),
        (2, "hired_employees", T0, "h.csv", 4, '5,"A, B",,-1,"7"\n'),
        (3, "jobs", T0, "j.csv", 1, '"",x\n'),
    ]
    got = sorted(rows_of(uploads.upload_validation(records_df(spark, rows))))
    assert got == [
        (1, "departments", "d.csv", 1, "bad_integer"),
        (1, "departments", "d.csv", 2, "field_count"),
        (1, "departments", "d.csv", 3, "null_id"),
        (1, "departments", "d.csv", 4, "field_count"),
        (2, "hired_employees", "h.csv", 1, "bad_integer"),
        (2, "hired_employees", "h.csv", 2, "bad_integer"),
        (3, "jobs", "j.csv", 1, "bad_integer"),
    ]
    verdicts = {r[0]: r[3:] for r in rows_of(uploads.upload_verdicts(records_df(spark, rows)))}
    assert verdicts == {1: (1, 5, 4, False), 2: (1, 4, 2, False), 3: (1, 1, 1, False)}


def test_manifest_and_rebuilt_files_are_byte_exact(spark, tmp_path):
    rows = [
        (1, "jobs", T0, "jobs_a.csv", 2, '2,"x\ny"\r\n'),
        (1, "jobs", T0, "jobs_a.csv", 1, "\ufeff1,Analyst\r\n"),
        (1, "jobs", T0, "jobs_a.csv", 1, "\ufeff1,Analyst\r\n"),
        (1, "jobs", T0, "jobs_a.csv", 3, "3,é\n"),
        (1, "jobs", T0, "jobs_b.csv", 1, "4,b\n"),
        (2, "jobs", T0, "jobs_c.csv", 1, "5,c\n"),
    ]
    df = records_df(spark, rows)
    manifest = {r[0]: r[1:] for r in rows_of(uploads.upload_file_manifest(df))}
    content_a = "\ufeff1,Analyst\r\n" + '2,"x\ny"\r\n' + "3,é\n"
    assert manifest["jobs_a.csv"] == (1, "jobs", 3, len(content_a.encode("utf-8")), True, 2)
    assert manifest["jobs_b.csv"] == (1, "jobs", 1, 4, False, 0)
    root = write_upload_files(df, str(tmp_path / "files"))
    parts = sorted(glob.glob(os.path.join(root, "upload_id=1", "file_name=jobs_a.csv", "part-*")))
    data = b"".join(open(p, "rb").read() for p in parts)
    assert data == content_a.encode("utf-8")
    typed = read_typed_csv(spark, upload_folder(root, 1), landing_schema("jobs"))
    assert sorted(rows_of(typed)) == [(1, "Analyst"), (2, "x\ny"), (3, "é"), (4, "b")]


def test_changes_and_late_arrivals(spark):
    t1, t2, t3 = dt.datetime(2021, 4, 1, 6), dt.datetime(2021, 7, 1, 6), dt.datetime(2021, 10, 1, 6)
    rows = [
        (31, "hired_employees", t1, "h1.csv", 1, "1,Ana,2021-01-01T00:00:00Z,1,1\n"),
        (31, "hired_employees", t1, "h1.csv", 2, "2,Bo,2021-02-01T00:00:00Z,1,1\n"),
        (32, "hired_employees", t2, "h2.csv", 1, "1,Ana,2021-01-01T00:00:00Z,1,1\n"),
        (32, "hired_employees", t2, "h2.csv", 2, "2,Bob,2021-02-01T00:00:00Z,1,1\n"),
        (32, "hired_employees", t2, "h2.csv", 3, "3,Cy,2021-03-15T12:00:00Z,1,1\n"),
        (32, "hired_employees", t2, "h2.csv", 4, "4,Di,2021-06-30T00:00:00Z,1,1\n"),
        (33, "hired_employees", t3, "h3.csv", 1, "x,bad,,,\n"),
        (34, "hired_employees", t3 + dt.timedelta(days=1), "h4.csv", 1, "3,Cy,2021-03-15T12:00:00Z,1,1\n"),
        (34, "hired_employees", t3 + dt.timedelta(days=1), "h4.csv", 2, "5,Ed,2021-01-10T00:00:00Z,1,1\n"),
    ]
    df = records_df(spark, rows)
    changes = sorted(rows_of(uploads.upload_changes(df)))
    assert changes == [
        (32, 31, 2, "changed"),
        (32, 31, 3, "added"),
        (32, 31, 4, "added"),
        (34, 32, 1, "removed"),
        (34, 32, 2, "removed"),
        (34, 32, 4, "removed"),
        (34, 32, 5, "added"),
    ]
    late = sorted(rows_of(uploads.late_upload_records(df)))
    # Hire 3 arrived with upload 32 although hired before upload 31 was delivered.
    assert late == [
        (3, 32, dt.datetime(2021, 3, 15, 12), 16),
        (5, 34, dt.datetime(2021, 1, 10), 172),
    ]


def test_expression_parser_agrees_with_csv_reader(spark, sf001, tmp_path):
    records = read_upload_records(spark, sf001)
    verdicts = {r["upload_id"]: r for r in uploads.upload_verdicts(records).collect()}
    root = write_upload_files(records, str(tmp_path / "all"))
    checked = uploads.checked_records(records)
    for upload_id, v in verdicts.items():
        if not v["loadable"]:
            rows = required_check(
                read_typed_csv(spark, upload_folder(root, upload_id), landing_schema(v["object"])),
                LANDING_FIELDS[v["object"]],
                v["object"],
            )
            with pytest.raises(Exception):
                rows.write.format("noop").mode("overwrite").save()
            continue
        from_files = read_typed_csv(spark, upload_folder(root, upload_id), landing_schema(v["object"]))
        fields = landing_schema(v["object"]).fields
        parsed = checked.where(F.col("upload_id") == upload_id).select(
            *[
                (F.col("_vals")[i].cast("bigint") if f.dataType.simpleString() == "bigint" else F.col("_vals")[i]).alias(f.name)
                for i, f in enumerate(fields)
            ]
        )
        assert sorted(rows_of(from_files), key=repr) == sorted(rows_of(parsed), key=repr)


def test_large_file_rebuilds_from_ordered_parts(spark, tmp_path):
    # Made-up records, arriving out of order, with CR LF and LF endings and a quoted line break.
    n = 600
    records = []
    for i in range(1, n + 1):
        body = f'{i},"Name {i}\nline"' if i % 97 == 0 else f"{i},Name {i}"
        end = "\r\n" if i % 2 else "\n"
        records.append((5, "jobs", T0, "big.csv", i, ("\ufeff" if i == 1 else "") + body + end))
    df = records_df(spark, list(reversed(records))).repartition(7)
    # Keep the range partitions apart (adaptive execution would merge them at this size).
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        root = write_upload_files(df, str(tmp_path / "big"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    parts = sorted(glob.glob(os.path.join(root, "upload_id=5", "file_name=big.csv", "part-*")))
    assert len(parts) > 1
    data = b"".join(open(p, "rb").read() for p in parts)
    assert data == "".join(r[5] for r in records).encode("utf-8")
    # A file with one line ending throughout reads back typed, part by part.
    crlf = [(6, "jobs", T0, "crlf.csv", i, r[5].rstrip("\r\n") + "\r\n") for i, r in enumerate(records, 1)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        root2 = write_upload_files(records_df(spark, crlf).repartition(5), str(tmp_path / "crlf"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    typed = read_typed_csv(spark, upload_folder(root2, 6), landing_schema("jobs"))
    assert typed.count() == n
    assert typed.where(F.col("job").contains("\n")).count() == n // 97
    assert typed.where(F.col("job").endswith("\r")).count() == 0


def test_record_load_accepts_mixed_line_ends_and_keeps_rows_on_failure(spark):
    from hrlake.plans import jobs
    from hrlake.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark)
    good = records_df(spark, [
        (7, "jobs", T0, "j.csv", 1, "\ufeff1,Analyst\r\n"),
        (7, "jobs", T0, "j.csv", 2, '2,"Line\nBreak"\n'),
        (7, "jobs", T0, "j.csv", 2, '2,"Line\nBreak"\n'),
        (7, "jobs", T0, "j.csv", 3, '3,""\r\n'),
        (7, "jobs", T0, "j.csv", 4, "4,\n"),
    ])
    out = jobs.load_upload_records(wh, "jobs", good)
    assert (out.loaded, out.row_count) == (True, 4)
    expected = [(1, "Analyst"), (2, "Line\nBreak"), (3, ""), (4, None)]
    assert sorted(rows_of(wh.landing("jobs")), key=repr) == sorted(expected, key=repr)
    bad = records_df(spark, [(8, "jobs", T0, "k.csv", 1, "5,New\n"), (8, "jobs", T0, "k.csv", 2, "x,Bad\n")])
    failed = jobs.load_upload_records(wh, "jobs", bad)
    assert not failed.loaded and "bad_integer" in failed.error
    assert sorted(rows_of(wh.landing("jobs")), key=repr) == sorted(expected, key=repr)
    nulls = records_df(spark, [(9, "jobs", T0, "n.csv", 1, ",Nobody\n")])
    assert not jobs.load_upload_records(wh, "jobs", nulls).loaded
