"""The hiring reports and the counts they are built from.

`hires_per_quarter` and `departments_above_mean` reproduce the two stored
reports exactly, including their quirks:

* the quarterly report groups by department *name*, so ids sharing a name
  merge, and puts every NULL, unmatched or unnamed job into one NULL group;
* the department report's `mean_hires` is no mean: it is the department id's
  own hire count in the chosen year (over all names the id is listed under),
  and a department passes when its all-time count is strictly greater.
  Departments without a hire in that year are dropped, not zero-filled.

Each report is one plan: the base's distinct is one shuffle (with map-side
de-duplication), and the conditional counts aggregate partially before a
second, small shuffle. No Python runs in these plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_month, hire_quarter, hire_time, hire_year
from hrlake.operators.bases import (
    hire_details,
    hire_details_by_department_id,
    named_departments,
)

DEFAULT_YEAR = 2021
HIRES_PER_TASK = 500_000


def _dated(hires: DataFrame) -> DataFrame:
    """Hire rows with a datetime. The strict parse turns non-NULL text into a
    time or fails the job, so this equals keeping non-NULL hire times, but the
    test is pushed into the scan and no row is parsed twice."""
    return hires.where(F.col("datetime").isNotNull())


def _quarter_counts(quarter_col="hire_date"):
    q = hire_quarter(quarter_col)
    return [F.count(F.when(q == n, 1)).alias(f"Q{n}") for n in (1, 2, 3, 4)]


def hires_per_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """New hires per (department name, job name) in each quarter of `year`.

    Columns department, job, Q1..Q4 (0 for an empty quarter); only pairs with
    a hire in `year`; ordered by department, job with NULLs first.
    """
    base = hire_details(hires, departments, jobs)
    return (
        base.where(hire_year("hire_date") == F.lit(year))
        .groupBy("department", "job")
        .agg(*_quarter_counts())
        .orderBy(F.col("department").asc_nulls_first(), F.col("job").asc_nulls_first())
    )


def quarterly_hire_counts(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Base hires per department, job and quarter of `year` (the report before its pivot)."""
    base = hire_details(hires, departments, jobs)
    return (
        base.where(hire_year("hire_date") == F.lit(year))
        .groupBy("department", "job", hire_year("hire_date").alias("year"), hire_quarter("hire_date").alias("quarter"))
        .agg(F.count("employee_id").alias("new_hire_count"))
    )


def hires_per_quarter_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The quarterly report for every year at once: department, job, year, Q1..Q4."""
    base = hire_details(_dated(hires), departments, jobs)
    return (
        base.groupBy("department", "job", hire_year("hire_date").alias("year"))
        .agg(*_quarter_counts())
    )


def hires_per_quarter_by_department_id(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Quarterly hires in `year` per (dept_id, department, job), so departments
    sharing a name are not merged."""
    base = hire_details_by_department_id(hires, departments, jobs)
    return (
        base.where(hire_year("hire_date") == F.lit(year))
        .groupBy("dept_id", "department", "job")
        .agg(*_quarter_counts())
    )


def _distinct_hires(hires: DataFrame) -> DataFrame:
    """Distinct hire_id, hire_date and dept_id.

    Nearly all hires differ, so finding copies before the shuffle would only fill
    memory. The number of tasks grows with the hires, so that each holds few.
    """
    base = hires.select(
        F.col("id").alias("hire_id"), hire_time("datetime").alias("hire_date"), F.col("department_id").alias("dept_id")
    )
    return base.repartition(1 + hires.count() // HIRES_PER_TASK, *base.columns).distinct()


def _hires_per_id(hires: DataFrame, **counts: Column) -> DataFrame:
    """Counts of base hires per department id, before any join.

    Hires are counted where they lie, so a department with a large part of all
    hires reaches the join with its names as a single row.
    """
    return _distinct_hires(hires).groupBy("dept_id").agg(*[count.alias(name) for name, count in counts.items()])


def _department_names(departments: DataFrame) -> DataFrame:
    """Distinct named listings: dept_id and department."""
    return named_departments(departments).distinct().select(F.col("_dept_key").alias("dept_id"), "department")


def _in_year(year: int) -> Column:
    return F.count(F.when(hire_year("hire_date") == F.lit(year), 1))


def department_hires_in_year(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Base hires per department id in `year`: the report's `mean_hires`. Each name of an id counts its hires."""
    names = _department_names(departments).groupBy("dept_id").agg(F.count(F.lit(1)).alias("names"))
    counts = _hires_per_id(hires, in_year=_in_year(year)).where("in_year > 0")
    return counts.join(names, "dept_id").select("dept_id", (F.col("in_year") * F.col("names")).alias("mean_hires"))


def department_hires_total(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """All-time base hires per (dept_id, department), undated hires included."""
    counts = _hires_per_id(hires, total_hires=F.count(F.lit(1)))
    return counts.join(_department_names(departments), "dept_id").select("dept_id", "department", "total_hires")


def department_hire_breakdown(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per (dept_id, department): total_hires split into in_year, other_years, undated."""
    counts = _hires_per_id(
        hires,
        total_hires=F.count(F.lit(1)),
        in_year=_in_year(year),
        other_years=F.count(F.when(hire_year("hire_date") != F.lit(year), 1)),
        undated=F.count(F.when(F.col("hire_date").isNull(), 1)),
    )
    named = counts.join(_department_names(departments), "dept_id")
    return named.select("dept_id", "department", "total_hires", "in_year", "other_years", "undated")


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments whose all-time hires exceed their own hires in `year`.

    `total_hires` is the id's count for each of its names; `mean_hires` is its
    count in `year` times the number of its names.
    """
    counts = _hires_per_id(hires, total_hires=F.count(F.lit(1)), in_year=_in_year(year))
    return above_mean(counts, departments).orderBy(F.col("total_hires").desc(), "dept_id", F.col("department").asc_nulls_first())


def above_mean(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """The department report, unordered, from each department id's total_hires and in_year."""
    names = _department_names(departments)
    listed = names.groupBy("dept_id").agg(F.count(F.lit(1)).alias("names"))
    above = (
        counts.where("in_year > 0")
        .join(listed, "dept_id")
        .withColumn("mean_hires", F.col("in_year") * F.col("names"))
        .where("total_hires > mean_hires")
    )
    return above.join(names, "dept_id").select("dept_id", "department", "total_hires", "mean_hires")


def department_yearly_hires(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per (dept_id, year): distinct (hire id, hire time) pairs, so an id
    listed under two names does not count a hire twice."""
    counts = _distinct_hires(_dated(hires)).groupBy("dept_id", hire_year("hire_date").alias("year")).agg(F.count(F.lit(1)).alias("hires"))
    return counts.join(_department_names(departments).select("dept_id"), "dept_id", "left_semi")


def department_year_over_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Each department's hires in a year next to its hires in the year before.

    The yearly counts are small (departments x years), so the previous year is
    found with a window over each department's rows instead of a self-join.
    """
    yearly = department_yearly_hires(hires, departments)
    w = Window.partitionBy("dept_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_hires = F.lag("hires").over(w)
    previous = F.when(prev_year == F.col("year") - 1, prev_hires).otherwise(F.lit(0)).cast("bigint")
    return yearly.select(
        "dept_id",
        "year",
        "hires",
        previous.alias("previous_hires"),
    ).withColumn("change", F.col("hires") - F.col("previous_hires"))


def job_hires_per_year(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dated quarterly-base hires per (job, year); NULL jobs form one group."""
    base = hire_details(_dated(hires), departments, jobs)
    return (
        base.groupBy("job", hire_year("hire_date").alias("year"))
        .agg(F.count("employee_id").alias("hires"))
    )


def monthly_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dated quarterly-base hires per calendar (year, month)."""
    base = hire_details(_dated(hires), departments, jobs)
    return (
        base.groupBy(hire_year("hire_date").alias("year"), hire_month("hire_date").alias("month"))
        .agg(F.count("employee_id").alias("hires"))
    )


def top_departments_in_year(
    hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR, k: int = 10
) -> DataFrame:
    """The k department ids with the most hires in `year`, ties by smaller id.

    `orderBy(...).limit(k)` plans as a top-k (each task keeps k rows), so no
    full sort happens; the rank is numbered over those k rows only.
    """
    counts = department_hires_in_year(hires, departments, year)
    top = counts.orderBy(F.col("mean_hires").desc(), F.col("dept_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("mean_hires").desc(), F.col("dept_id").asc()))
    return top.select(
        rank.cast("bigint").alias("rank"), "dept_id", F.col("mean_hires").alias("hires")
    ).orderBy("rank")


def report_differences(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Why the two reports count different numbers of hires in `year`, per department name.

    Both count more than the distinct (employee id, hire time) pairs in `hires`.
    The quarterly report adds a hire for each further spelling of its name
    (`extra_names`) and each further job title (`extra_jobs`). The department
    report adds one for each further department id of that name (`extra_ids`).
    """
    rows = hire_details(_dated(hires), departments, jobs).where(hire_year("hire_date") == F.lit(year))
    hire = ["department", "employee_id", "hire_date"]
    spellings = rows.groupBy(*hire, "name").agg(F.count(F.lit(1)).alias("titles"))
    people = spellings.groupBy(*hire).agg(F.count(F.lit(1)).alias("names"), F.sum("titles").alias("rows"))
    quarterly = people.groupBy("department").agg(
        F.count(F.lit(1)).alias("hires"), F.sum("names").alias("names"), F.sum("rows").alias("quarterly_hires")
    )
    per_id = _hires_per_id(_dated(hires), in_year=_in_year(year)).join(_department_names(departments), "dept_id")
    per_name = per_id.groupBy("department").agg(F.sum("in_year").alias("department_hires"))
    return quarterly.join(per_name, "department").select(
        "department",
        "hires",
        (F.col("names") - F.col("hires")).alias("extra_names"),
        (F.col("quarterly_hires") - F.col("names")).alias("extra_jobs"),
        (F.col("department_hires") - F.col("hires")).alias("extra_ids"),
        "quarterly_hires",
        "department_hires",
    )
