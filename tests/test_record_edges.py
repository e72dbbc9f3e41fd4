"""Records, exports and late deliveries at the edges. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hrlake.functions.csv_record import field_value, is_bad_integer, raw_fields, record_body
from hrlake.operators import reports
from hrlake.runtime import fresh_folder
from hrlake.schemas import landing_schema
from hrlake.sources.csv_files import read_header_csv, write_header_csv


@pytest.mark.parametrize(
    ("record", "fields"),
    [
        ('1,"' + "x" * 200_000 + '"\n', ["1", "x" * 200_000]),
        ('1,"' + '""' * 50_000 + '"', ["1", '"' * 50_000]),
        ('1,a"b,c"d', ["1", 'a"b,c"d']),
        ('1,"never closed', ["1", '"never closed']),
        (',"",', [None, "", None]),
    ],
)
def test_fields_of_one_record(spark, record, fields):
    df = spark.createDataFrame([(record,)], "record string").select(raw_fields(record_body(F.col("record"))).alias("raw"))
    assert df.select(F.transform("raw", field_value)).first()[0] == fields


def test_integer_with_a_line_break_is_bad(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("+7",)], "v string")
    assert [r[0] for r in df.select(is_bad_integer(F.col("v"))).collect()] == [False, True, False]


def test_export_ignores_file_size_settings(spark):
    df = spark.range(100).select("id", F.when(F.col("id") == 3, "\u0001").otherwise(F.concat(F.lit("n"), "id")).alias("department"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    try:
        path = write_header_csv(df.coalesce(2), fresh_folder(spark, "edge-export"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(map(tuple, read_header_csv(spark, path, landing_schema("departments")).collect())) == sorted(map(tuple, df.collect()))


def test_no_join_carries_single_hires(spark):
    """Two names of one id count its hires twice in the year's figure, once in each total."""
    day = "2021-05-01T00:00:00Z"
    hires = spark.createDataFrame([(1, day, 7), (1, day, 7), (2, "2020-01-01T00:00:00Z", 7), (3, None, 7), (4, day, 8)], "id long, datetime string, department_id long")
    departments = spark.createDataFrame([(7, "a"), (7, "b"), (7, "a"), (8, "c"), (9, None)], "id long, department string")
    assert sorted(map(tuple, reports.departments_above_mean(hires, departments).collect())) == [(7, "a", 3, 2), (7, "b", 3, 2)]
    assert sorted(map(tuple, reports.department_hires_in_year(hires, departments).collect())) == [(7, 2), (8, 1)]
    plan = reports.department_hires_total(hires, departments)._jdf.queryExecution().optimizedPlan().toString()
    assert "datetime" not in plan.split("Join")[0]
