"""Comparison helpers: results as multisets of plain Python tuples."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (int, float, str, dt.datetime)):
        return int(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str, tables=("departments", "jobs", "hired_employees", "upload_records")) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
