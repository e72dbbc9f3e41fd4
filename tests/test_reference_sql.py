"""Every query with reference SQL returns exactly the rows that SQL returns
(as a multiset) on the sf0.01 tables."""

from __future__ import annotations

import pytest

from hrlake import runs
from hrlake.operators import reference_sql, reference_sql_names
from tests.helpers import duckdb_rows, spark_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(runs, name)(spark, sf001)
    got = spark_rows(df)
    want = duckdb_rows(reference_sql(name), sf001)
    assert sum(got.values()) == sum(want.values())
    assert got == want
