"""Data-quality checks on the landing tables.

The landing tables are loaded as delivered: ids repeat, rows repeat, names
differ only in case or Unicode form, and references can dangle. These checks
make that visible before the reports run. All are grouped aggregations that
pre-aggregate map-side before their shuffle, so a key holding a large share
of the rows is collapsed in every task before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_time, is_valid_hire_time
from hrlake.functions.text import normal_form

HIRE_COLUMNS = ["id", "name", "datetime", "department_id", "job_id"]
SPREAD = 32  # join keys over which the hires of one reference are spread


def _distinct_with_null(col: str):
    """Distinct values of `col` where NULL counts as one more value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("bigint"))


def duplicate_hire_rows(hires: DataFrame) -> DataFrame:
    """Hire rows present more than once (all five columns equal, NULLs equal)."""
    return (
        hires.groupBy(*HIRE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def hire_id_conflicts(hires: DataFrame) -> DataFrame:
    """Employee ids carried by more than one distinct hire row.

    Ids with two or more distinct rows are found first with a partially
    aggregated count; the distinct name and datetime counts then run only
    over those ids' rows, not over every hire.
    """
    rows = hires.select(*HIRE_COLUMNS).distinct()
    multi = rows.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("variants")).where(
        F.col("variants") >= 2
    )
    conflicting = rows.join(multi, rows["id"] == multi["_id"])
    return conflicting.groupBy("id", "variants").agg(
        _distinct_with_null("name").alias("names"),
        _distinct_with_null("datetime").alias("datetimes"),
    )


def rehired_employees(hires: DataFrame) -> DataFrame:
    """Employee ids hired at two or more distinct times, with first and last hire."""
    # Non-NULL text parses or fails the job, so testing the text is enough.
    dated = hires.where(F.col("datetime").isNotNull()).select("id", hire_time("datetime").alias("t"))
    return (
        dated.groupBy("id")
        .agg(
            F.count_distinct("t").alias("hires"),
            F.min("t").alias("first_hire"),
            F.max("t").alias("last_hire"),
        )
        .where(F.col("hires") >= 2)
    )


def _reference_status(dim: DataFrame, name_col: str) -> DataFrame:
    """One row per listed id: whether any of its listings carries a name."""
    return dim.groupBy(F.col("id").alias("_ref_id")).agg(
        F.max(F.col(name_col).isNotNull()).alias("_named")
    )


def _problem(ref_col: str):
    return (
        F.when(F.col(ref_col).isNull(), F.lit("missing"))
        .when(F.col("_ref_id").isNull(), F.lit("orphan"))
        .when(~F.col("_named"), F.lit("unnamed"))
    )


def _with_status(hires: DataFrame, ref_col: str, status: DataFrame, problem_col: str) -> DataFrame:
    """Add the problem of one reference. A reference that many hires share is spread over
    `SPREAD` join keys, and the few status rows are repeated for each."""
    copies = status.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = hires.withColumn("_slot", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
    joined = spread.join(copies, (F.col(ref_col) == F.col("_ref_id")) & (F.col("_slot") == F.col("_part")), "left")
    return joined.select(*hires.columns, _problem(ref_col).alias(problem_col))


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hire rows whose department or job reference is missing, unmatched or unnamed.

    Each dimension is first reduced to one status row per id, so the joins
    cannot fan out and every hire row appears at most once.
    """
    found = hires.select("id", "department_id", "job_id")
    found = _with_status(found, "department_id", _reference_status(departments, "department"), "department_problem")
    found = _with_status(found, "job_id", _reference_status(jobs, "job"), "job_problem")
    return found.where(F.col("department_problem").isNotNull() | F.col("job_problem").isNotNull())


def hire_datetime_check(hires: DataFrame) -> DataFrame:
    """Hire rows whose datetime is missing or not a real UTC hire time.

    Uses the tolerant parse, so bad text is reported instead of failing the job.
    """
    problem = F.when(F.col("datetime").isNull(), F.lit("missing")).when(
        ~is_valid_hire_time("datetime"), F.lit("malformed")
    )
    return hires.select("id", "datetime", problem.alias("problem")).where(F.col("problem").isNotNull())


def _name_conflicts(dim: DataFrame, name_col: str, count_name: str) -> DataFrame:
    return (
        dim.groupBy("id")
        .agg(_distinct_with_null(name_col).alias(count_name), F.count(F.lit(1)).alias("listings"))
        .where(F.col(count_name) >= 2)
    )


def department_name_conflicts(departments: DataFrame) -> DataFrame:
    """Department ids listed under two or more distinct names (NULL is a value)."""
    return _name_conflicts(departments, "department", "names")


def job_name_conflicts(jobs: DataFrame) -> DataFrame:
    """Job ids listed under two or more distinct titles (NULL is a value)."""
    return _name_conflicts(jobs, "job", "titles")


def shared_department_names(departments: DataFrame) -> DataFrame:
    """Non-NULL department names carried by two or more ids; the quarterly report merges them."""
    return (
        departments.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.count_distinct("id").alias("ids"))
        .where(F.col("ids") >= 2)
    )


def _without_references(dim: DataFrame, hires: DataFrame, ref_col: str) -> DataFrame:
    # The referenced ids are de-duplicated first: partial aggregation shrinks
    # the hire side to its distinct ids before the anti join shuffles it.
    used = hires.select(F.col(ref_col).alias("_used")).where(F.col("_used").isNotNull()).distinct()
    listings = dim.distinct()
    return listings.join(used, listings["id"] == used["_used"], "left_anti")


def departments_without_hires(departments: DataFrame, hires: DataFrame) -> DataFrame:
    """Distinct department listings (id, department) that no hire row refers to."""
    return _without_references(departments.select("id", "department"), hires, "department_id")


def jobs_without_hires(jobs: DataFrame, hires: DataFrame) -> DataFrame:
    """Distinct job listings (id, job) that no hire row refers to."""
    return _without_references(jobs.select("id", "job"), hires, "job_id")


def _profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column. Each column is read and counted by itself, so no row is copied for the others."""
    rows = []
    for name in df.columns:
        values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("rows")))
        rows.append(
            values.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                F.coalesce(nulls, F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_values"),
            ).select(
                F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "row_count", "null_count", "distinct_values"
            )
        )
    return reduce(DataFrame.unionByName, rows)


def landing_table_profile(departments: DataFrame, jobs: DataFrame, hires: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every landing-table column."""
    return (
        _profile(departments, "departments")
        .unionByName(_profile(jobs, "jobs"))
        .unionByName(_profile(hires, "hired_employees"))
    )


def near_duplicate_hire_names(hires: DataFrame) -> DataFrame:
    """(id, normal form) pairs spelled in two or more byte-distinct ways.

    Only ids with at least two distinct names can qualify, so those are found
    first in the JVM and only their names go through the normal-form UDF.
    """
    pairs = hires.select("id", "name").where(F.col("name").isNotNull()).distinct()
    multi = pairs.groupBy("id").count().where(F.col("count") >= 2).select("id")
    candidates = pairs.join(multi, "id", "left_semi")
    return (
        candidates.select("id", "name", normal_form("name").alias("normalized_name"))
        .groupBy("id", "normalized_name")
        .agg(F.count("name").alias("spellings"))
        .where(F.col("spellings") >= 2)
    )


def department_name_variants(departments: DataFrame) -> DataFrame:
    """Normal forms carried by two or more byte-distinct department names."""
    pairs = departments.select("id", "department").where(F.col("department").isNotNull()).distinct()
    names = pairs.select("department").distinct()
    forms = names.select("department", normal_form("department").alias("normalized_name"))
    return (
        pairs.join(forms, "department")
        .groupBy("normalized_name")
        .agg(F.count_distinct("department").alias("spellings"), F.count_distinct("id").alias("ids"))
        .where(F.col("spellings") >= 2)
    )
