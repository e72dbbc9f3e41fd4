"""The two reports on the hand-made fixture, row by row and in order."""

from __future__ import annotations

import pytest

from hrlake.operators import bases, reports
from tests.fixtures import EXPECTED_R1, EXPECTED_R2, golden_tables
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return golden_tables(spark, tmp_path_factory.mktemp("golden"))


def r1(t, year=2021):
    return reports.hires_per_quarter(t["hired_employees"], t["departments"], t["jobs"], year)


def r2(t, year=2021):
    return reports.departments_above_mean(t["hired_employees"], t["departments"], year)


def test_quarterly_report_rows_and_order(tables):
    df = r1(tables)
    assert df.columns == ["department", "job", "Q1", "Q2", "Q3", "Q4"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string"] + ["bigint"] * 4
    assert rows_of(df) == EXPECTED_R1


def test_department_report_rows_and_order(tables):
    df = r2(tables)
    assert df.columns == ["dept_id", "department", "total_hires", "mean_hires"]
    assert rows_of(df) == EXPECTED_R2


def test_base_sizes(tables):
    t = tables
    assert bases.hire_details(t["hired_employees"], t["departments"], t["jobs"]).count() == 14
    assert bases.department_hire_base(t["hired_employees"], t["departments"]).count() == 13


def test_a_real_average_would_differ(tables):
    # Only departments 1 and 2 beat the average of 2021 counts; the report keeps 6 too.
    assert {r[0] for r in rows_of(r2(tables))} == {1, 2, 6}


def test_doubled_inputs_change_nothing(tables):
    doubled = {k: v.unionAll(v) for k, v in tables.items()}
    assert rows_of(r1(doubled)) == EXPECTED_R1
    assert rows_of(r2(doubled)) == EXPECTED_R2


def test_department_listed_under_two_names(spark, tables):
    extra = spark.createDataFrame([(2, "Platform"), (5, "Helpdesk")], "id bigint, department string")
    t = dict(tables, departments=tables["departments"].unionByName(extra))
    got = rows_of(r1(t))
    assert ("Helpdesk", "Manager", 0, 0, 1, 0) in got
    assert ("Platform", None, 0, 0, 1, 2) in got
    assert len(got) == len(EXPECTED_R1) + 2
    r2_rows = rows_of(r2(t))
    assert 2 not in {r[0] for r in r2_rows}


def test_other_year(tables):
    got = rows_of(r1(tables, 2022))
    assert got == [("Sales", "Analyst", 1, 0, 0, 0), ("Sales", "Manager", 1, 0, 0, 0)]


def test_parts_add_up(tables):
    t = tables
    counts = rows_of(reports.quarterly_hire_counts(t["hired_employees"], t["departments"], t["jobs"]))
    pivot = {}
    for dept, job, year, q, n in counts:
        assert year == 2021
        pivot.setdefault((dept, job), [0, 0, 0, 0])[q - 1] += n
    assert sorted((k[0] or "", k[1] or "", *v) for k, v in pivot.items()) == sorted(
        (d or "", j or "", *q) for d, j, *q in EXPECTED_R1
    )
    in_year = dict(rows_of(reports.department_hires_in_year(t["hired_employees"], t["departments"])))
    assert in_year == {1: 3, 2: 3, 5: 1, 6: 1}
    totals = {(d, n): c for d, n, c in rows_of(reports.department_hires_total(t["hired_employees"], t["departments"]))}
    assert totals == {(1, "Sales"): 5, (2, "Engineering"): 4, (3, "Legal"): 1, (5, "Support"): 1, (6, "Sales"): 2}
    breakdown = rows_of(reports.department_hire_breakdown(t["hired_employees"], t["departments"]))
    for dept_id, name, total, in_y, other, undated in breakdown:
        assert total == in_y + other + undated
    assert (2, "Engineering", 4, 3, 0, 1) in breakdown


def test_all_years_and_by_id(tables):
    t = tables
    all_years = rows_of(reports.hires_per_quarter_all_years(t["hired_employees"], t["departments"], t["jobs"]))
    assert {r for r in all_years if r[2] == 2021} == {(d, j, 2021, *q) for d, j, *q in EXPECTED_R1}
    by_id = rows_of(reports.hires_per_quarter_by_department_id(t["hired_employees"], t["departments"], t["jobs"]))
    assert (1, "Sales", "Analyst", 2, 0, 0, 0) in by_id
    assert (6, "Sales", "Analyst", 0, 0, 1, 0) in by_id


def test_session_time_zone_changes_nothing(spark, tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows_of(r1(tables)) == EXPECTED_R1
        assert rows_of(r2(tables)) == EXPECTED_R2
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert rows_of(r1(tables)) == EXPECTED_R1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_year_over_year_and_top(tables):
    t = tables
    yoy = rows_of(reports.department_year_over_year(t["hired_employees"], t["departments"]))
    # Department 1 in 2021: hires 1, 2 and 3 (one hire under two names) give 3.
    assert (1, 2021, 3, 0, 3) in yoy
    assert (1, 2022, 2, 3, -1) in yoy
    assert (6, 2021, 1, 0, 1) in yoy
    top = rows_of(reports.top_departments_in_year(t["hired_employees"], t["departments"]))
    assert top == [(1, 1, 3), (2, 2, 3), (3, 5, 1), (4, 6, 1)]
