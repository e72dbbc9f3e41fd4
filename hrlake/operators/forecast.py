"""Forecast hires per department and quarter, to plan recruiting.

Most departments hire a few people a quarter, so one quarter's count says
little about the next year's. The forecast therefore shares out the latest
year's total: by each department's share of all hires and by each quarter's,
both averaged over all earlier years, where each year counts half as much as
the one after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_quarter, hire_time, hire_year

FORECAST_YEAR = 2023
QUARTERS = (1, 2, 3, 4)


def department_hiring_forecast(hires: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """department_id, quarter and expected_hires in `year`, from hires before it.

    A hire is a distinct (id, hire time, department id) without NULLs. Every
    department with an earlier hire has a row for each quarter.
    """
    hired = hires.where("id IS NOT NULL AND datetime IS NOT NULL AND department_id IS NOT NULL")
    hired = hired.select("id", "department_id", hire_time("datetime").alias("hired")).distinct()
    counts = (
        hired.groupBy("department_id", hire_year("hired").alias("year"), hire_quarter("hired").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("hires"))
        .where(F.col("year") < year)
    )
    # One row per year, so the windows over all of them order a handful of rows.
    by_quarter = [F.sum(F.when(F.col("quarter") == q, F.col("hires")).otherwise(0)).alias(f"q{q}") for q in QUARTERS]
    everything = Window.partitionBy()
    latest = F.max("year").over(everything)
    years = counts.groupBy("year").agg(F.sum("hires").alias("total"), *by_quarter).withColumn("weight", F.pow(F.lit(0.5), latest - F.col("year")))
    years = years.withColumn("weight", F.col("weight") / F.sum("weight").over(everything))
    quarter_shares = F.array(*[F.sum(F.col("weight") * F.col(f"q{q}") / F.col("total")).over(everything) for q in QUARTERS])
    level = F.max_by("total", "year").over(everything)
    years = years.select("year", (F.col("weight") / F.col("total")).alias("per_hire"), F.transform(quarter_shares, lambda share: share * level).alias("expected"))
    shares = counts.join(years, "year").groupBy("department_id").agg(F.sum(F.col("hires") * F.col("per_hire")).alias("share"), F.max("expected").alias("expected"))
    return shares.select("department_id", "share", F.posexplode("expected")).select(
        "department_id", (F.col("pos") + 1).cast("bigint").alias("quarter"), (F.col("share") * F.col("col")).alias("expected_hires")
    )
