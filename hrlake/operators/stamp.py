"""Run-timestamp column.

Every row written by one job carries the same `__exec_ts__`: the UTC
wall-clock second at which the job started. It is a literal fixed once on
the driver, not `current_timestamp()`, which is re-evaluated per query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXEC_TS = "__exec_ts__"


def run_started_at() -> dt.datetime:
    """The current UTC time truncated to whole seconds, without a zone."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def add_run_timestamp(df: DataFrame, started_at: dt.datetime) -> DataFrame:
    """Add (or replace) `__exec_ts__` holding `started_at` on every row."""
    text = started_at.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    return df.withColumn(EXEC_TS, F.lit(text).cast("timestamp_ntz"))
