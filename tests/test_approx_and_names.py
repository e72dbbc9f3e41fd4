"""Approximate statistics against exact ones, and name normal forms."""

from __future__ import annotations

import math
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from hrlake import runs
from hrlake.functions.text import normal_form, normal_form_text
from hrlake.operators import quality
from tests.helpers import rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, data_root, scale):
    folder = str(data_root / scale)
    est = dict(rows_of(runs.approx_distinct_hires_per_department(spark, folder)))
    exact = dict(
        duckdb.sql(
            f"SELECT department_id, count(DISTINCT id) FROM '{folder}/hired_employees.parquet' "
            "WHERE department_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(est) == set(exact)
    large = [d for d, n in exact.items() if n >= 100]
    within5 = sum(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in large)
    assert within5 >= 0.95 * len(large)
    for d, n in exact.items():
        if n >= 100:
            assert abs(est[d] - n) <= 0.15 * n
        else:
            assert abs(est[d] - n) <= 2
        assert est[d] >= 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_rank_within_bounds(spark, data_root, scale):
    folder = str(data_root / scale)
    est = dict(rows_of(runs.approx_median_hire_time_per_department(spark, folder)))
    times = {}
    for dept, t in duckdb.sql(
        f"SELECT department_id, strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') FROM '{folder}/hired_employees.parquet' "
        "WHERE department_id IS NOT NULL AND datetime IS NOT NULL"
    ).fetchall():
        times.setdefault(dept, []).append(t)
    assert set(est) == set(times)
    for dept, values in times.items():
        values.sort()
        n = len(values)
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == est[dept]]
        assert ranks, dept
        assert min(abs(r - target) for r in ranks) <= slack


def test_normal_form_rules(spark):
    # Made-up names: composed and decomposed accents, case, padding and inner runs.
    names = ["José  Pérez", unicodedata.normalize("NFD", "josé pérez"), " JOSÉ PÉREZ ", "Ana\tMaría", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normal_form("n")).collect()]
    assert got == [normal_form_text(n) for n in names]
    assert got[:3] == ["josé pérez"] * 3
    assert got[3:] == ["ana maría", None, ""]


def test_near_duplicate_names_and_law(spark):
    rows = [
        (1, "José Pérez", "2021-01-01T00:00:00Z", 1, 1),
        (1, unicodedata.normalize("NFD", "José Pérez"), "2021-01-01T00:00:00Z", 1, 1),
        (1, "JOSÉ PÉREZ ", "2021-01-01T00:00:00Z", 1, 1),
        (1, "José Pérez", "2021-01-01T00:00:00Z", 1, 1),
        (2, "Bo", None, 1, 1),
        (2, "Bob", None, 1, 1),
        (3, None, None, 1, 1),
        (3, "", None, 1, 1),
    ]
    schema = "id bigint, name string, datetime string, department_id bigint, job_id bigint"
    df = spark.createDataFrame(rows, schema)
    assert rows_of(quality.near_duplicate_hire_names(df)) == [(1, "josé pérez", 3)]
    # Re-case and re-pad one spelling (it stays byte-distinct): the result is unchanged.
    altered = df.withColumn(
        "name", F.when(F.col("name") == "JOSÉ PÉREZ ", F.lit("  josé PÉREZ")).otherwise(F.col("name"))
    )
    assert rows_of(quality.near_duplicate_hire_names(altered)) == [(1, "josé pérez", 3)]
    departments = spark.createDataFrame(
        [(1, "Sales - North"), (2, "sales  - north"), (3, "Sales - North"), (4, None), (5, "Legal")], "id bigint, department string"
    )
    assert rows_of(quality.department_name_variants(departments)) == [("sales - north", 2, 3)]


def test_profile_counts_byte_distinct_values(spark):
    # Made-up landing rows: NULLs, an empty string, repeats and two Unicode forms of one name.
    deps = spark.createDataFrame(
        [(1, "Café"), (1, "Café"), (2, unicodedata.normalize("NFD", "Café")), (3, ""), (4, None)],
        "id bigint, department string",
    )
    jobs_df = spark.createDataFrame([(1, None)], "id bigint, job string")
    hires = spark.createDataFrame(
        [(1, "a", None, None, None), (1, "a", "2021-01-01T00:00:00Z", 1, None)],
        "id bigint, name string, datetime string, department_id bigint, job_id bigint",
    )
    got = {(t, c): (r, n, d) for t, c, r, n, d in rows_of(quality.landing_table_profile(deps, jobs_df, hires))}
    assert got[("departments", "id")] == (5, 0, 4)
    assert got[("departments", "department")] == (5, 1, 3)
    assert got[("jobs", "job")] == (1, 1, 0)
    assert got[("hired_employees", "name")] == (2, 0, 1)
    assert got[("hired_employees", "job_id")] == (2, 2, 0)
    assert len(got) == 9
