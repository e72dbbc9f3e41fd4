"""Discovered keys and references, names as of the hire, snapshot comparison and two-way clustering, with answers worked out by hand or by brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from hrlake import runs
from hrlake.operators import discovery
from hrlake.operators.discovery import discovered_keys, discovered_references
from hrlake.operators.history import hires_with_department_then
from hrlake.plans import jobs
from hrlake.plans.warehouse import Warehouse
from hrlake.schemas import landing_schema
from hrlake.streaming.upload_stream import UPLOAD_RECORD_SCHEMA


def test_keys_equal_brute_force(spark):
    rows = [(i % 7, i % 5 or None, i % 3, str(i % 35)) for i in range(100)] + [(None, 1, 0, ""), (1, None, 0, "")]
    table = spark.createDataFrame(rows, "a int, b int, c int, d string")
    for allowance in (0, 0.05, 0.7):
        distinct, want = set(rows), []
        for size in range(1, 5):
            for picked in combinations(range(4), size):
                extra = len(distinct) - len({tuple(r[i] for i in picked) for r in distinct})
                if extra <= allowance * len(distinct) and not any(set(k) <= set(picked) for k, _ in want):
                    want.append((picked, extra))
        got = discovered_keys({"t": table.union(table)}, allowance).collect()
        assert {(r.column_set, r.distinct_rows, r.extra_rows) for r in got} == {(",".join("abcd"[i] for i in k), len(distinct), e) for k, e in want}


def test_only_likely_keys_are_counted(spark, monkeypatch):
    counted, distinct_counts = [], discovery._distinct_counts
    monkeypatch.setattr(discovery, "_distinct_counts", lambda table, sets: counted.extend(sets) or distinct_counts(table, sets))
    table = spark.range(20_000).selectExpr("id % 200 AS a", "id div 200 AS b", "id % 18000 AS c")
    assert discovery.keys_of(table) == {("a", "b"): (20_000, 0), ("b", "c"): (20_000, 0)}
    assert set(counted) == {("a", "b", "c"), ("a", "b"), ("b", "c")}


def test_references_count_broken_rows(spark):
    towns = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "id long, name string")
    trips = spark.createDataFrame([(i % 20, i % 60 if i else None, "t1") for i in range(201)], "town long, far long, label string")
    got = discovered_references({"towns": towns, "trips": trips, "none": trips.limit(0)}, 0.2).collect()
    assert {tuple(r) for r in got if r.to_table == "towns"} == {("trips", "town", "towns", "id", 201, 0), ("trips", "far", "towns", "id", 200, 30), ("trips", "label", "towns", "name", 201, 0)}


def test_columns_with_too_many_values_are_not_compared(spark, monkeypatch):
    compared, broken_rows = [], discovery._broken_rows
    monkeypatch.setattr(discovery, "_broken_rows", lambda tables, columns, pairs: compared.extend((columns[a][1], columns[b][1]) for a, b in pairs) or broken_rows(tables, columns, pairs))
    towns = spark.range(50).withColumnRenamed("id", "town")
    trips = spark.range(5_000).selectExpr("id", "id % 50 AS start")
    got = discovered_references({"towns": towns, "trips": trips}).collect()
    assert sorted(compared) == [("start", "town"), ("town", "id")]  # not trips.id, which has 4,950 values too many
    assert {tuple(r) for r in got} == {("trips", "start", "towns", "town", 5_000, 0), ("towns", "town", "trips", "id", 50, 0)}


def test_departments_are_named_as_of_the_hire(spark):
    lists = [(11, 1, ["1,Sales", "2,"]), (12, 5, ["9,x,y"]), (13, 5, ["1,Old"]), (14, 5, ["1,Shop", "1,Store", '3,""']), (15, 9, ["1,Last"])]
    records = [(u, "departments", dt.datetime(2021, 1, day), f"{u}.csv", n, text) for u, day, texts in lists for n, text in enumerate(texts)]
    hires = [(1, "2020-12-31T23:59:59Z", 1), (2, "2021-01-01T00:00:00Z", 1), (3, "2021-01-04T23:59:59Z", 2), (4, "2021-01-05T00:00:00Z", 1), (5, None, 1), (6, "2021-02-01T00:00:00Z", None), (7, "2021-01-08T00:00:00Z", 3), (8, "2022-01-01T00:00:00Z", 1)]
    table = spark.createDataFrame([(i, "n", time, dept, 1) for i, time, dept in [*hires, hires[1]]], landing_schema("hired_employees"))
    got = hires_with_department_then(table, spark.createDataFrame(records, UPLOAD_RECORD_SCHEMA)).collect()
    want = [(1, None, None), (2, "Sales", 11), (3, None, 11), (4, "Shop", 14), (4, "Store", 14), (5, None, None), (6, None, 15), (7, "", 14), (8, "Last", 15)]
    assert sorted(((r.hire_id, r.department, r.upload_id) for r in got), key=repr) == want
    none = hires_with_department_then(table, spark.createDataFrame([], UPLOAD_RECORD_SCHEMA))
    assert none.where("upload_id IS NULL AND department IS NULL").count() == len(hires)


def test_changes_since_a_snapshot(spark):
    wh = Warehouse.fresh(spark)
    old = {"departments": [(1, "a"), (1, "a"), (2, None)], "jobs": [(1, "x")], "hired_employees": []}
    new = {"departments": [(1, "a"), (2, ""), (3, "c")], "jobs": [(1, "x")], "hired_employees": [(1, None, None, None, None)]}
    for obj, rows in old.items():
        wh.put_landing(obj, spark.createDataFrame(rows, landing_schema(obj)))
    jobs.backup_all(wh, "2022-02-02")
    assert jobs.changes_since_snapshot(wh, "2022-02-02").count() == 0
    for obj, rows in new.items():
        wh.put_landing(obj, spark.createDataFrame(rows, landing_schema(obj)))
    got = sorted(map(tuple, jobs.changes_since_snapshot(wh, "2022-02-02").collect()))
    assert got == [("departments", 1, 1, 0), ("departments", 2, 1, 1), ("departments", 3, 0, 1), ("hired_employees", 1, 0, 1)]


def test_either_column_alone_skips_most_files(spark, data_root):
    for folder in ("sf0.01", "odd"):
        files = runs.hires_clustered_two_ways(spark, f"{data_root}/{folder}").collect()
        hires = spark.read.parquet(f"{data_root}/{folder}/hired_employees.parquet")
        assert len(files) >= 64 and sum(f.row_count for f in files) == hires.count()
        assert max(f.row_count for f in files) < 2 * hires.count() / len(files)
        for column in ("department_id", "datetime"):
            spans = [(f[f"min_{column}"], f[f"max_{column}"]) for f in files if f[f"min_{column}"] is not None]
            values = hires.where(F.col(column).isNotNull()).groupBy(column).count().collect()
            covered = sum(r["count"] * sum(a <= r[0] <= b for a, b in spans) for r in values)
            assert covered <= 0.35 * len(files) * sum(r["count"] for r in values)
