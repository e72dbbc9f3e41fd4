"""Small hand-made hiring tables for tests.

All names, ids and dates here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.schemas import landing_schema
from hrlake.sources.csv_files import read_typed_csv

DEPARTMENTS_CSV = """1,Sales
2,Engineering
3,Legal
4,
5,Support
6,Sales
"""

JOBS_CSV = """1,Analyst
2,Manager
3,
"""

HIRES_CSV = """1,Ana,2021-01-01T00:00:00Z,1,1
2,Bo,2021-03-31T23:59:59Z,1,1
2,Bo,2021-03-31T23:59:59Z,1,1
3,Cy,2021-04-01T00:00:00Z,1,2
3,Cyrus,2021-04-01T00:00:00Z,1,2
4,Di,2022-01-01T00:00:00Z,1,1
5,Ed,2021-07-15T12:00:00Z,2,
6,Flo,2021-12-31T23:59:59Z,2,99
7,Gus,2021-10-01T00:00:00Z,2,3
8,,,2,1
9,Hal,2020-12-31T23:59:59Z,3,1
10,Ivy,2021-05-05T05:05:05Z,4,1
11,Jo,2021-05-05T05:05:05Z,99,1
12,Kit,2021-05-05T05:05:05Z,,1
13,Lu,2021-08-01T00:00:00Z,5,2
14,Max,2021-09-30T23:59:59Z,6,1
15,Noa,2019-06-01T00:00:00Z,6,1
16,Oz,2022-02-02T00:00:00Z,1,2
"""

EXPECTED_R1 = [
    ("Engineering", None, 0, 0, 1, 2),
    ("Sales", "Analyst", 2, 0, 1, 0),
    ("Sales", "Manager", 0, 2, 0, 0),
    ("Support", "Manager", 0, 0, 1, 0),
]

EXPECTED_R2 = [
    (1, "Sales", 5, 3),
    (2, "Engineering", 4, 3),
    (6, "Sales", 2, 1),
]


def write_text(path, text: str, encoding: str = "utf-8") -> str:
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return str(path)


def csv_table(spark: SparkSession, folder, name: str, text: str) -> DataFrame:
    """Read CSV text, written to a file under `folder`, as a typed landing table."""
    path = write_text(folder / f"{name}.csv", text)
    return read_typed_csv(spark, path, landing_schema(name))


def golden_tables(spark: SparkSession, folder) -> dict[str, DataFrame]:
    return {
        "departments": csv_table(spark, folder, "departments", DEPARTMENTS_CSV),
        "jobs": csv_table(spark, folder, "jobs", JOBS_CSV),
        "hired_employees": csv_table(spark, folder, "hired_employees", HIRES_CSV),
    }
