"""Registered jobs whose output is not fixed by SQL, checked against the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hrlake import runs
from hrlake.sources.landing import read_landing
from tests.helpers import rows_of


def test_inferred_scan_returns_every_hire(spark, sf001):
    got = runs.csv_infer_scan(spark, sf001)
    assert got.columns == ["id", "name", "datetime", "department_id", "job_id"]
    types = dict((f.name, f.dataType.simpleString()) for f in got.schema.fields)
    assert types["id"] == "bigint" and types["name"] == "string"
    src = read_landing(spark, sf001, "hired_employees")
    key = ["id", "name", "department_id", "job_id"]
    cast = lambda df: df.select(*[F.col(c).cast("bigint" if c != "name" else "string").alias(c) for c in key])
    assert sorted(rows_of(cast(got)), key=repr) == sorted(rows_of(cast(src)), key=repr)
    assert got.where(F.col("datetime").isNull()).count() == src.where(F.col("datetime").isNull()).count()


def test_run_timestamp_on_jobs(spark, sf001):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    df = runs.run_timestamp_stamp(spark, sf001)
    rows = rows_of(df)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert df.columns == ["id", "job", "__exec_ts__"]
    stamps = {r[2] for r in rows}
    assert len(stamps) == 1
    (stamp,) = stamps
    assert start <= stamp <= end and stamp.microsecond == 0
    src = rows_of(read_landing(spark, sf001, "jobs"))
    by_key = lambda r: (r[0], r[1] is None, r[1] or "")
    assert sorted(((r[0], r[1]) for r in rows), key=by_key) == sorted(src, key=by_key)
