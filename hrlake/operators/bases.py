"""The de-duplicated hire bases the reports count.

The two reports de-duplicate differently, so each has its own base:

* the quarterly base keeps (employee id, person name, hire time, department
  name, job name): one id under two spellings of its name counts twice;
* the department base keeps (hire id, hire time, department id, department
  name): person name and job play no part.

Both pair every hire with every departments row of equal id (a department id
listed under two names fans out) and drop pairs without a department name.
The department base de-duplicates each side before its join, which gives the
same rows because its key includes the department id.
Jobs are a true left join: a NULL, unmatched or unnamed job leaves a NULL job.
Join strategies are left to Catalyst and adaptive execution: the dimensions
are broadcast when their measured size is small, shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_time


def named_departments(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("id").alias("_dept_key"), "department").where(
        F.col("department").isNotNull()
    )


def hire_details(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Base of the quarterly report: employee_id, name, hire_date, department, job."""
    h = hires.select(
        F.col("id").alias("employee_id"),
        "name",
        hire_time("datetime").alias("hire_date"),
        "department_id",
        "job_id",
    )
    d = named_departments(departments)
    j = jobs.select(F.col("id").alias("_job_key"), "job")
    return (
        h.join(d, h["department_id"] == d["_dept_key"], "inner")
        .join(j, h["job_id"] == j["_job_key"], "left")
        .select("employee_id", "name", "hire_date", "department", "job")
        .distinct()
    )


def hire_details_by_department_id(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Quarterly base that also keeps the department id, so departments sharing
    a name stay apart: employee_id, name, hire_date, dept_id, department, job."""
    h = hires.select(
        F.col("id").alias("employee_id"),
        "name",
        hire_time("datetime").alias("hire_date"),
        "department_id",
        "job_id",
    )
    d = named_departments(departments)
    j = jobs.select(F.col("id").alias("_job_key"), "job")
    return (
        h.join(d, h["department_id"] == d["_dept_key"], "inner")
        .join(j, h["job_id"] == j["_job_key"], "left")
        .select("employee_id", "name", "hire_date", F.col("_dept_key").alias("dept_id"), "department", "job")
        .distinct()
    )


def department_hire_base(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Base of the department report: hire_id, hire_date, dept_id, department.

    The key holds the department id, so both sides are de-duplicated before
    the join: distinct (hire id, hire time, department id) joined with
    distinct named (id, name) listings is already distinct. The large hire
    shuffle then carries no department names, and no distinct follows the join.
    """
    h = hires.select(
        F.col("id").alias("hire_id"),
        hire_time("datetime").alias("hire_date"),
        F.col("department_id").alias("dept_id"),
    ).distinct()
    d = named_departments(departments).distinct()
    return h.join(d, h["dept_id"] == d["_dept_key"], "inner").select("hire_id", "hire_date", "dept_id", "department")


def hire_dates(hires: DataFrame) -> DataFrame:
    """Every hire row with its parsed UTC hire time, year and quarter."""
    t = hire_time("datetime")
    return hires.select(
        "id",
        "datetime",
        t.alias("hire_time"),
        F.year(t).cast("bigint").alias("year"),
        F.quarter(t).cast("bigint").alias("quarter"),
    )
