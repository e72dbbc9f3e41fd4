"""Approximate per-department statistics over all hire rows.

These use Spark's mergeable sketches (HyperLogLog, which starts as a short list
for small departments, and the Greenwald-Khanna
quantile summary), so each task summarizes its rows and only small sketches
are shuffled, however many rows one department holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_time

# 2^14 registers: a relative standard error below 1%. Small counts are almost exact.
LOG_REGISTERS = 14

# Quantile-summary accuracy: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000


def approx_distinct_hires_per_department(hires: DataFrame, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """Estimated distinct employee ids per non-NULL department_id, all years."""
    return (
        hires.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(log_registers))).cast("bigint").alias("employees"))
    )


def approx_median_hire_time_per_department(hires: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Estimated median hire time per department_id (repeats counted)."""
    # Non-NULL text parses or fails the job, so testing the text is enough.
    dated = hires.where(F.col("department_id").isNotNull() & F.col("datetime").isNotNull()).select(
        "department_id", hire_time("datetime").alias("t")
    )
    return dated.groupBy("department_id").agg(
        F.percentile_approx("t", 0.5, accuracy).alias("median_hire_time")
    )
