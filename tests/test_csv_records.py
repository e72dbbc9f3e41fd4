"""Large quoted CSV files read in slices. All values are made up for the tests."""

from __future__ import annotations

import pytest

from hrlake.schemas import landing_schema
from hrlake.sources.csv_files import read_typed_csv

SCHEMA = landing_schema("departments")


@pytest.fixture
def small_slices(spark):
    names = {"spark.sql.files.maxPartitionBytes": "50", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_slices_give_the_rows_of_one_read(spark, tmp_path, small_slices):
    values = ["plain", "two\nlines", 'say ""no""\n\n', "x" * 120 + "\n" + "y" * 120, "a\r\nb", '""', ",", "\n" * 70, ""]
    rows = [(i, values[i * 7 % 9]) for i in range(120)]
    for name, end in {"a.csv": "\n", "b.csv": "\r\n"}.items():
        (tmp_path / name).write_bytes(("﻿" + end.join(f'{i},"{v}"' for i, v in rows)).encode())
    got = read_typed_csv(spark, str(tmp_path), SCHEMA)
    assert sorted(map(tuple, got.collect())) == sorted(2 * [(i, v.replace('""', '"')) for i, v in rows])
    assert got.count() == 240


@pytest.mark.parametrize("text", ["1,a\n\n2,b\n", "1,a\nx,b\n", "1,a\n2,b,c\n", "1,a\n2\n", "\n1,a\n", '1,a\n2,"b\n3,c\n'])
def test_misfit_records_fail_counts_too(spark, tmp_path, text):
    (tmp_path / "d.csv").write_text(text)
    rows = read_typed_csv(spark, str(tmp_path / "d.csv"), SCHEMA)
    for use in (rows.collect, rows.count, rows.select("id").distinct().count):
        with pytest.raises(Exception, match="malformed CSV record"):
            use()
