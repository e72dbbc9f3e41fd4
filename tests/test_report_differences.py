"""Differences between the reports, and the hiring forecast. All people and figures are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_quarter, hire_time, hire_year
from hrlake.operators.forecast import department_hiring_forecast
from hrlake.operators.reports import report_differences
from hrlake.schemas import landing_schema
from hrlake.sources.landing import read_landing

MAY, JUNE, EARLIER = "2021-05-01T00:00:00Z", "2021-06-01T00:00:00Z", "2020-05-01T00:00:00Z"


def test_every_difference_has_its_reason(spark):
    hires = [
        (1, "Ana", MAY, 1, 1),
        (1, "Ana", MAY, 1, 1),  # repeated: counted once
        (1, "ANA", MAY, 1, 1),  # a second spelling
        (1, None, MAY, 1, 1),  # no name counts as a third
        (2, "Bo", MAY, 1, 1),
        (2, "Bo", MAY, 1, 2),  # a second job title
        (2, "Bo", MAY, 1, 9),  # an unknown job counts as a third
        (3, "Cy", JUNE, 1, 1),
        (3, "Cy", JUNE, 2, 1),  # department 2 has the same name
        (4, "Di", EARLIER, 1, 1),
        (5, "Ed", None, 1, 1),
        (6, "Fe", MAY, 3, None),
        (7, "Gu", MAY, 4, 1),  # department 4 has no name
    ]
    found = report_differences(
        spark.createDataFrame(hires, landing_schema("hired_employees")),
        spark.createDataFrame([(1, "Sales"), (2, "Sales"), (3, "Legal"), (3, "Legal"), (4, None), (5, "Idle")], landing_schema("departments")),
        spark.createDataFrame([(1, "Clerk"), (2, "Analyst")], landing_schema("jobs")),
    )
    assert sorted(map(tuple, found.collect())) == [("Legal", 1, 0, 0, 0, 1, 1), ("Sales", 3, 2, 2, 1, 7, 4)]


def hires_of(spark, counts):
    """One hire a row for each (department, year, quarter): count."""
    rows = [(i, None, f"{year}-{3 * quarter:02}-01T00:00:{i:02}Z", dept, None) for (dept, year, quarter), n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, landing_schema("hired_employees"))


def test_forecast_shares_out_the_latest_total(spark):
    counts = {(1, 2021, 1): 2, (1, 2022, 1): 3, (2, 2022, 2): 1}
    found = {(r.department_id, r.quarter): r.expected_hires for r in department_hiring_forecast(hires_of(spark, counts)).collect()}
    # 2022 weighs 2/3 and 2021 1/3: department 1 has 2/3 * 3/4 + 1/3 of all hires, and so has quarter 1.
    first, second = 5 / 6, 1 / 6
    assert found == pytest.approx({(1, 1): 4 * first * first, (1, 2): 4 * first * second, (1, 3): 0, (1, 4): 0, (2, 1): 4 * second * first, (2, 2): 4 * second * second, (2, 3): 0, (2, 4): 0})
    later = department_hiring_forecast(hires_of(spark, counts | {(1, 2023, 3): 9, (5, 2024, 1): 2}))
    assert {(r.department_id, r.quarter): r.expected_hires for r in later.collect()} == pytest.approx(found)
    assert department_hiring_forecast(hires_of(spark, counts), 2021).count() == 0


@pytest.mark.parametrize("year", [2019, 2022, 2023])
def test_forecast_beats_repeating_the_year_before(spark, sf001, year):
    hires = read_landing(spark, sf001, "hired_employees")
    dated = hires.dropna(subset=["id", "datetime", "department_id"]).select("id", "department_id", hire_time("datetime").alias("t")).distinct()
    count = [F.count(F.when(hire_year("t") == y, 1)).alias(name) for name, y in (("actual", year), ("before", year - 1))]
    actual = dated.groupBy("department_id", hire_quarter("t").alias("quarter")).agg(*count)
    both = department_hiring_forecast(hires, year).join(actual, ["department_id", "quarter"], "left").fillna(0)
    errors = both.agg(*[F.sum(F.abs(F.col("actual") - F.col(c))) for c in ("expected_hires", "before")]).first()
    assert errors[0] < 0.85 * errors[1]
