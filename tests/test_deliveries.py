"""Histories, restatements, versions and parsing over whole deliveries, with answers worked out by hand.

All uploads, names and hire times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from hrlake.operators import history
from hrlake.operators.quality import landing_table_profile, orphan_hires
from hrlake.operators.uploads import upload_validation, upload_verdicts
from hrlake.plans import deliveries, jobs
from hrlake.plans.warehouse import Warehouse
from hrlake.runtime import run_id
from hrlake.streaming.upload_stream import UPLOAD_RECORD_SCHEMA

ANA, BO, CY = "1,Ana,2021-02-01T00:00:00Z,1,1\n", "2,Bo,2021-05-01T00:00:00Z,2,9\n", "3,Cy,2021-02-02T00:00:00Z,1,1\n"
UPLOADS = [  # in delivery order, one a day
    (11, "departments", ["1,Sales\n", "2,Legal\n"]),
    (21, "jobs", ["1,Analyst\n"]),
    (22, "jobs", ["1,Analyst", "2,Clerk\n"]),  # the first record has no line end
    (31, "hired_employees", [ANA, BO]),
    (12, "departments", ["1,Sales Team\n", "2,Legal\n"]),
    (32, "hired_employees", [ANA, "7,5\n"]),  # too few fields: never loaded
    (33, "hired_employees", [BO, BO, CY]),
    (34, "hired_employees", [ANA, BO, CY]),
]


def day(n: int) -> dt.datetime:
    return dt.datetime(2022, 1, 1 + n)


@pytest.fixture(scope="module")
def records(spark):
    rows = [(u, obj, day(i), f"f{u}.csv", n, text) for i, (u, obj, texts) in enumerate(UPLOADS) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3] + rows[-5:], UPLOAD_RECORD_SCHEMA)  # some were captured twice


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_history_has_a_row_for_each_unbroken_run(records):
    got = found(history.hire_record_history(records).select("name", "valid_from", "valid_to"))
    assert got == sorted([("Ana", day(3), day(6)), ("Ana", day(7), None), ("Bo", day(3), None), ("Cy", day(6), None)], key=repr)


def test_restatements_name_the_delivery_that_changed_a_figure(records):
    assert found(history.quarterly_report_restatements(records, 2021)) == sorted(
        [
            (31, "Sales", "Analyst", 1, 0, 1),
            (31, "Legal", None, 2, 0, 1),
            (12, "Sales", "Analyst", 1, 1, 0),
            (12, "Sales Team", "Analyst", 1, 0, 1),
            (34, "Sales Team", "Analyst", 1, 1, 2),
        ],
        key=repr,
    )
    assert history.quarterly_report_restatements(records.limit(0), 2021).count() == 0


def test_only_superseded_versions_are_deleted(spark, records):
    wh = Warehouse.fresh(spark)
    assert found(deliveries.load_and_expire(wh, records)) == sorted(
        [
            ("departments", 11, 2, False),
            ("departments", 12, 2, True),
            ("jobs", 21, 1, False),
            ("jobs", 22, 2, True),
            ("hired_employees", 31, 2, False),
            ("hired_employees", 33, 3, False),
            ("hired_employees", 34, 3, True),
        ],
        key=repr,
    )
    assert wh.landing("hired_employees").count() == 3 and len(wh.versions(wh.landing_db, "hired_employees")) == 1
    assert wh.expire_versions(wh.landing_db, "hired_employees") == []
    other = Warehouse(spark, wh.root, wh.landing_db)
    other.put_landing("jobs", wh.landing("jobs"))
    assert other.expire_versions(wh.landing_db, "jobs") == []  # the old version was written by someone else


def test_a_record_without_line_end_only_parses_by_itself(records):
    got = {row[0]: row[1:] for row in found(deliveries.parse_agreement(records))}
    assert got[22] == ("jobs", 0, 2, 0, 2)
    assert got[33] == ("hired_employees", 3, 3, 0, 0)
    assert set(got) == {11, 12, 21, 22, 31, 33, 34} and all(v[3:] == (0, 0) for u, v in got.items() if u != 22)


def test_report_versions_count_up(spark, records):
    wh = Warehouse.fresh(spark, report_db=f"rdz_{run_id()}")
    deliveries.load_and_expire(wh, records)
    for year in (2020, 2021):
        jobs.build_reports(wh, "rdz", year)
    got = [r for r in found(jobs.report_versions(wh)) if r[0] == "rdz_new_hires_qtr"]
    assert [(r[1], r[3], r[4]) for r in got] == [(1, 0, False), (2, 2, True)] and got[0][2] <= got[1][2]


def test_copies_count_once_in_verdicts_and_validation(records):
    assert found(upload_validation(records)) == [(32, "hired_employees", "f32.csv", 1, "field_count")]
    got = {r["upload_id"]: (r["files"], r["records"], r["bad_records"], r["loadable"]) for r in upload_verdicts(records).collect()}
    assert got[32] == (1, 2, 1, False) and got[34] == (1, 3, 0, True) and got[11] == (1, 2, 0, True)


def test_orphans_and_profile(spark):
    hires = spark.createDataFrame(
        [(1, "a", None, 7, 1), (2, "b", None, 8, 1), (3, None, None, None, 2), (3, "b", None, 9, 5)],
        "id long, name string, datetime string, department_id long, job_id long",
    )
    departments = spark.createDataFrame([(7, "x"), (7, None), (8, None)], "id long, department string")
    titles = spark.createDataFrame([(1, "t"), (2, None)], "id long, job string")
    assert found(orphan_hires(hires, departments, titles)) == sorted(
        [(2, 8, 1, "unnamed", None), (3, None, 2, "missing", "unnamed"), (3, 9, 5, "orphan", "orphan")], key=repr
    )
    profile = found(landing_table_profile(departments, titles.limit(0), hires))
    assert ("departments", "department", 3, 2, 1) in profile and ("jobs", "job", 0, 0, 0) in profile
    assert ("hired_employees", "datetime", 4, 4, 0) in profile and ("hired_employees", "id", 4, 0, 3) in profile
