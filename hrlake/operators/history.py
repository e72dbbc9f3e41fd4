"""What each delivered upload changed: versions of hire records and restated report figures.

Every loadable upload replaces its object's landing table. Both analyses work
on all uploads at once, so no table is rebuilt upload by upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_quarter, hire_time, hire_year
from hrlake.functions.ranges import range_of
from hrlake.operators.reports import DEFAULT_YEAR
from hrlake.operators.uploads import EPOCH_NTZ, rows_by_upload, upload_verdicts
from hrlake.schemas import LANDING_OBJECTS

SPREAD = 32  # join keys over which the hires of one department are spread


def delivered_uploads(records: DataFrame) -> DataFrame:
    """Loadable uploads with their `turn`: 1 for the first one delivered, then counting up.

    There is one row per upload, so the unpartitioned window sorts only a handful of rows.
    """
    turn = F.row_number().over(Window.orderBy("uploaded_at", "upload_id"))
    return upload_verdicts(records).where("loadable").select("upload_id", "object", "uploaded_at", turn.alias("turn"))


def hire_record_history(records: DataFrame) -> DataFrame:
    """Every version of every hire record with the period in which it was in force.

    One row per record (all five columns) and unbroken run of uploads that
    hold it: `valid_from` is the delivery time of the run's first upload,
    `valid_to` that of the first upload after the run, NULL while it lasts.
    A record that vanishes and returns has two rows.
    """
    records = records.where(F.col("object") == "hired_employees")
    turns = delivered_uploads(records)
    rows = rows_by_upload(records, "hired_employees")
    cols = [c for c in rows.columns if c != "upload_id"]
    held = rows.join(turns.select("upload_id", "turn"), "upload_id").groupBy(*cols).agg(F.collect_set("turn").alias("turns"))
    # In sorted order, a run starts after a gap and ends before one.
    held = held.withColumn("turns", F.array_sort("turns"))
    first = F.filter("turns", lambda t, i: F.coalesce(F.get("turns", i - 1), F.lit(-1)) != t - 1)
    last = F.filter("turns", lambda t, i: F.coalesce(F.get("turns", i + 1), F.lit(-1)) != t + 1)
    after = F.transform(last, lambda t: t + 1)
    runs = held.select(*cols, F.explode(F.arrays_zip(first.alias("first"), after.alias("after"))).alias("run"))
    runs = runs.select(*cols, F.col("run.first").alias("first"), F.col("run.after").alias("after"))
    starts = turns.select(F.col("turn").alias("first"), F.col("uploaded_at").alias("valid_from"))
    ends = turns.select(F.col("turn").alias("after"), F.col("uploaded_at").alias("valid_to"))
    return runs.join(starts, "first").join(ends, "after", "left").select(*cols, "valid_from", "valid_to")


def quarterly_report_restatements(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Figures of the quarterly hires report of `year` that each delivery changed.

    One row per upload, department, job and quarter whose count differs from
    the one before that upload; a missing report row counts as 0. The hires of
    the year are reduced to distinct rows before they are repeated for every
    upload during which they were in force.
    """
    turns = delivered_uploads(records)
    so_far = Window.orderBy("turn")

    def in_force(obj: str):
        return F.last(F.when(F.col("object") == obj, F.col("upload_id")), ignorenulls=True).over(so_far).alias(obj)

    states = turns.select("turn", *[in_force(obj) for obj in LANDING_OBJECTS])
    tables = {
        obj: rows_by_upload(records, obj).join(turns.select("upload_id"), "upload_id", "left_semi").withColumnRenamed("upload_id", obj)
        for obj in LANDING_OBJECTS
    }
    hires = (
        tables["hired_employees"]
        .where(F.col("datetime").isNotNull())
        .withColumn("hire_date", hire_time("datetime"))
        .where(hire_year("hire_date") == F.lit(year))
        .select("hired_employees", F.col("id").alias("employee_id"), "name", "hire_date", "department_id", "job_id")
        .distinct()
    )
    departments = tables["departments"].where(F.col("department").isNotNull()).withColumnRenamed("id", "department_id")
    titles = tables["jobs"].withColumnRenamed("id", "job_id")
    base = (
        hires.join(states, "hired_employees")
        .join(departments.distinct(), ["departments", "department_id"])
        .join(titles.distinct(), ["jobs", "job_id"], "left")
        .select("turn", "employee_id", "name", "hire_date", "department", "job")
        .distinct()
    )
    keys = ["department", "job", "quarter"]
    counts = base.groupBy("turn", "department", "job", hire_quarter("hire_date").alias("quarter")).agg(F.count(F.lit(1)).alias("n"))
    # Every figure is the new one at its own turn and the previous one at the next.
    new = F.struct(F.col("turn"), F.lit(0).cast("bigint").alias("previous_hires"), F.col("n").alias("hires"))
    old = F.struct((F.col("turn") + 1).alias("turn"), F.col("n").alias("previous_hires"), F.lit(0).cast("bigint").alias("hires"))
    sides = counts.select(*keys, F.inline(F.array(new, old)))
    changed = (
        sides.groupBy("turn", *keys)
        .agg(F.sum("previous_hires").alias("previous_hires"), F.sum("hires").alias("hires"))
        .where("previous_hires <> hires")
    )
    return changed.join(turns.select("turn", "upload_id"), "turn").select("upload_id", *keys, "previous_hires", "hires")


def hires_with_department_then(hires: DataFrame, records: DataFrame) -> DataFrame:
    """Every distinct hire with the department's name on the list in force at the time of the hire.

    A delivered departments list is in force until the next one. A hire pairs with
    each name that the list has for its department. Hires without a listing stay,
    with a NULL name: undated ones, those before the first list, and those whose
    department is missing. Hires of a large department are joined in many tasks.
    """
    records = records.where(F.col("object") == "departments")
    lists = delivered_uploads(records).groupBy(F.unix_micros("uploaded_at").alias("since")).agg(F.max("upload_id").alias("upload_id")).orderBy("since").collect()  # one row per list
    hire_date = hire_time("datetime")
    at = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), F.col("hire_date"))
    rows = hires.select(F.col("id").alias("hire_id"), hire_date.alias("hire_date"), F.col("department_id").alias("dept_id")).distinct()
    in_force = F.get(F.array(*[F.lit(u).cast("long") for u in [None, *(r.upload_id for r in lists)]]), F.coalesce(range_of([r.since for r in lists], at), F.lit(0)))
    rows = rows.withColumn("upload_id", in_force).withColumn("slot", F.pmod(F.xxhash64("hire_id"), F.lit(SPREAD)))
    names = rows_by_upload(records, "departments").where(F.col("upload_id").isin(*[r.upload_id for r in lists])).distinct()
    names = names.select("upload_id", F.col("id").alias("dept_id"), "department", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("slot"))
    return rows.join(names, ["upload_id", "dept_id", "slot"], "left").select("hire_id", "hire_date", "dept_id", "department", "upload_id")
