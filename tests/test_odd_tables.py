"""The landing-table queries on the `odd` tables (NULLs, repeated rows and keys)
return exactly what their reference SQL returns."""

from __future__ import annotations

import pytest

from hrlake import runs
from hrlake.operators import reference_sql, reference_sql_names
from tests.helpers import duckdb_rows, spark_rows

LANDING_ONLY = [n for n in reference_sql_names() if "upload_records" not in reference_sql(n)]


@pytest.fixture(scope="session")
def odd(data_root):
    path = data_root / "odd"
    if not (path / "hired_employees.parquet").exists():
        pytest.skip("no odd tables")
    return str(path)


@pytest.mark.parametrize("name", LANDING_ONLY)
def test_odd_matches_reference_sql(spark, odd, name):
    got = spark_rows(getattr(runs, name)(spark, odd))
    want = duckdb_rows(reference_sql(name), odd, tables=("departments", "jobs", "hired_employees"))
    assert got == want
