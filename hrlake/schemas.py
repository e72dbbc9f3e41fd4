"""Declared schemas of the landing tables and the required-column check.

The schemas are JSON field lists (name, type, mode), the same description the
load uses for table creation and for the typed CSV read. INTEGER is 64-bit.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field lists of the three landing tables, in CSV column order.
DEPARTMENTS_FIELDS = [
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "department", "type": "STRING", "mode": "NULLABLE"},
]
JOBS_FIELDS = [
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "job", "type": "STRING", "mode": "NULLABLE"},
]
HIRED_EMPLOYEES_FIELDS = [
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "name", "type": "STRING", "mode": "NULLABLE"},
    {"name": "datetime", "type": "STRING", "mode": "NULLABLE"},
    {"name": "department_id", "type": "INTEGER", "mode": "NULLABLE"},
    {"name": "job_id", "type": "INTEGER", "mode": "NULLABLE"},
]

LANDING_FIELDS = {
    "departments": DEPARTMENTS_FIELDS,
    "jobs": JOBS_FIELDS,
    "hired_employees": HIRED_EMPLOYEES_FIELDS,
}
LANDING_OBJECTS = tuple(LANDING_FIELDS)

_TYPES = {"INTEGER": T.LongType(), "STRING": T.StringType()}


def fields_from_json(text: str) -> list[dict]:
    """Parse a JSON field list such as the ones above."""
    fields = json.loads(text)
    if not isinstance(fields, list):
        raise ValueError("a schema must be a JSON list of fields")
    return fields


def struct_type(fields: list[dict]) -> T.StructType:
    """StructType for a field list, all columns nullable.

    Spark does not enforce NOT NULL on files or Parquet tables, so REQUIRED
    columns are enforced by `required_check` instead.
    """
    return T.StructType([T.StructField(f["name"], _TYPES[f["type"].upper()], nullable=True) for f in fields])


def landing_schema(obj: str) -> T.StructType:
    return struct_type(LANDING_FIELDS[obj])


def required_columns(fields: list[dict]) -> list[str]:
    return [f["name"] for f in fields if f.get("mode", "NULLABLE").upper() == "REQUIRED"]


def _checked(col: str, table: str) -> Column:
    return F.when(
        F.col(col).isNull(),
        F.raise_error(F.lit(f"NULL value in REQUIRED column {col} of {table}")),
    ).otherwise(F.col(col))


def required_check(df: DataFrame, fields: list[dict], table: str) -> DataFrame:
    """Project `df` onto the declared columns, in order and with declared types,
    failing the job when a REQUIRED column holds a NULL.

    The check is an expression evaluated while the rows are written, so it
    adds no extra pass over the data.
    """
    required = set(required_columns(fields))
    cols = []
    for f in fields:
        name = f["name"]
        c = _checked(name, table) if name in required else F.col(name)
        cols.append(c.cast(_TYPES[f["type"].upper()]).alias(name))
    return df.select(*cols)
