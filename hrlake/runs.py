"""Runnable jobs over a folder of table files.

Each function takes a session and a folder holding the landing tables as
`<table>.parquet` (and `upload_records.parquet`), runs one job and returns its
result as a DataFrame. Jobs that write (loads, snapshots, stored reports) work
in a fresh folder under the cluster's shared checkpoint folder and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.operators import approx, bases, discovery, forecast, history, quality, reports, stamp, uploads
from hrlake.plans import deliveries, erasure, jobs, live_reports, merges
from hrlake.plans.warehouse import Warehouse
from hrlake.runtime import fresh_folder, run_id
from hrlake.schemas import LANDING_FIELDS, LANDING_OBJECTS, landing_schema, required_check
from hrlake.sources import avro
from hrlake.sources.csv_files import read_header_csv, read_inferred_csv, read_typed_csv, write_header_csv
from hrlake.sources.landing import read_landing, read_upload_records
from hrlake.sources.upload_files import upload_folder, write_upload_files


def _hires(spark, folder):
    return read_landing(spark, folder, "hired_employees")


def _departments(spark, folder):
    return read_landing(spark, folder, "departments")


def _jobs(spark, folder):
    return read_landing(spark, folder, "jobs")


# Reports and their parts -------------------------------------------------


def hires_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hires_per_quarter(_hires(spark, folder), _departments(spark, folder), _jobs(spark, folder))


def departments_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    return reports.departments_above_mean(_hires(spark, folder), _departments(spark, folder))


def report_differences(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_differences(_hires(spark, folder), _departments(spark, folder), _jobs(spark, folder))


def department_hiring_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.department_hiring_forecast(_hires(spark, folder))


def hire_dates(spark: SparkSession, folder: str) -> DataFrame:
    return bases.hire_dates(_hires(spark, folder))


def hire_details(spark: SparkSession, folder: str) -> DataFrame:
    return bases.hire_details(_hires(spark, folder), _departments(spark, folder), _jobs(spark, folder))


def department_hire_base(spark: SparkSession, folder: str) -> DataFrame:
    return bases.department_hire_base(_hires(spark, folder), _departments(spark, folder))


def quarterly_hire_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_hire_counts(_hires(spark, folder), _departments(spark, folder), _jobs(spark, folder))


def department_hires_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_hires_in_year(_hires(spark, folder), _departments(spark, folder))


def department_hires_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_hires_total(_hires(spark, folder), _departments(spark, folder))


def department_hire_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_hire_breakdown(_hires(spark, folder), _departments(spark, folder))


def hires_per_quarter_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hires_per_quarter_all_years(_hires(spark, folder), _departments(spark, folder), _jobs(spark, folder))


def hires_per_quarter_by_department_id(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hires_per_quarter_by_department_id(
        _hires(spark, folder), _departments(spark, folder), _jobs(spark, folder)
    )


def department_yearly_hires(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_yearly_hires(_hires(spark, folder), _departments(spark, folder))


def department_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_year_over_year(_hires(spark, folder), _departments(spark, folder))


def job_hires_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.job_hires_per_year(_hires(spark, folder), _departments(spark, folder), _jobs(spark, folder))


def monthly_hires(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_hires(_hires(spark, folder), _departments(spark, folder), _jobs(spark, folder))


def top_departments_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_departments_in_year(_hires(spark, folder), _departments(spark, folder))


# Data quality -------------------------------------------------------------


def duplicate_hire_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_hire_rows(_hires(spark, folder))


def hire_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hire_id_conflicts(_hires(spark, folder))


def rehired_employees(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rehired_employees(_hires(spark, folder))


def orphan_hires(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_hires(_hires(spark, folder), _departments(spark, folder), _jobs(spark, folder))


def hire_datetime_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hire_datetime_check(_hires(spark, folder))


def department_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.department_name_conflicts(_departments(spark, folder))


def job_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.job_name_conflicts(_jobs(spark, folder))


def shared_department_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shared_department_names(_departments(spark, folder))


def departments_without_hires(spark: SparkSession, folder: str) -> DataFrame:
    return quality.departments_without_hires(_departments(spark, folder), _hires(spark, folder))


def jobs_without_hires(spark: SparkSession, folder: str) -> DataFrame:
    return quality.jobs_without_hires(_jobs(spark, folder), _hires(spark, folder))


def landing_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.landing_table_profile(_departments(spark, folder), _jobs(spark, folder), _hires(spark, folder))


def near_duplicate_hire_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.near_duplicate_hire_names(_hires(spark, folder))


def department_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.department_name_variants(_departments(spark, folder))


def approx_distinct_hires_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_hires_per_department(_hires(spark, folder))


def approx_median_hire_time_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_median_hire_time_per_department(_hires(spark, folder))


# Upload records -------------------------------------------------------------


def _records(spark, folder):
    return read_upload_records(spark, folder)


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_validation(_records(spark, folder))


def upload_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_verdicts(_records(spark, folder))


def upload_changes(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_changes(_records(spark, folder))


def late_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.late_upload_records(_records(spark, folder))


def hire_record_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.hire_record_history(_records(spark, folder))


def quarterly_report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.quarterly_report_restatements(_records(spark, folder))


def hires_with_department_then(spark: SparkSession, folder: str) -> DataFrame:
    return history.hires_with_department_then(_hires(spark, folder), _records(spark, folder))


def merge_uploads_into_landing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all uploads in turn into empty landing tables and count the ids that each one changed."""
    return merges.merge_uploads(merges.MergedTables(spark, fresh_folder(spark, "merged")), _records(spark, folder))


def refresh_reports_from_changes(spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Keep both reports current over all uploads in turn and count the report rows that each one changed."""
    tables = merges.MergedTables(spark, fresh_folder(spark, "merged"))
    return live_reports.refresh_reports(live_reports.LiveReports(Warehouse.fresh(spark), tables, year), _records(spark, folder))


def rows_changed_since_snapshot(spark: SparkSession, folder: str, moment: str = "2021-12-31 00:00:00Z") -> DataFrame:
    """Load what was delivered by a moment, back it up, load the latest uploads and list the records that differ."""
    records, wh = _records(spark, folder), Warehouse.fresh(spark)
    turns = history.delivered_uploads(records).withColumn("early", F.col("uploaded_at") <= F.lit(moment).cast("timestamp"))
    latest = turns.groupBy("object").agg(F.max_by("upload_id", "turn").alias("last"), F.max_by(F.when(F.col("early"), F.col("upload_id")), F.when(F.col("early"), F.col("turn"))).alias("then"))
    chosen = {r.object: r for r in latest.collect()}  # one row per object

    def load(which: str) -> None:
        for obj in LANDING_OBJECTS:
            wh.create_if_absent(wh.landing_db, obj, LANDING_FIELDS[obj])
            if obj in chosen and chosen[obj][which] is not None:
                outcome = jobs.load_upload_records(wh, obj, records.where(F.col("upload_id") == chosen[obj][which]))
                if not outcome.loaded:
                    raise RuntimeError(f"{obj} did not load: {outcome.error}")

    load("then")
    day = moment[:10]
    failed = [f"{o.table_name}: {o.error}" for o in jobs.backup_all(wh, day) if o.error]
    if failed:
        raise RuntimeError("backup failed for " + "; ".join(failed))
    load("last")
    return jobs.changes_since_snapshot(wh, day)


def _all_tables(spark, folder):
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in (*LANDING_OBJECTS, "upload_records", "upload_files")}


def discovered_keys(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.discovered_keys(_all_tables(spark, folder))


def discovered_references(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.discovered_references(_all_tables(spark, folder))


def hires_clustered_two_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Store the hires by department and by hire time at once; describe every file."""
    wh = Warehouse.fresh(spark)
    path = wh.write_clustered_two_ways(wh.landing_db, "hires_two_ways", _hires(spark, folder), "department_id", "datetime")
    least_and_most = [how(c).alias(f"{name}_{c}") for c in ("department_id", "datetime") for name, how in (("min", F.min), ("max", F.max))]
    rows = spark.read.schema(landing_schema("hired_employees")).parquet(path)
    return rows.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("row_count"), *least_and_most)


def upload_record_parse_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.parse_agreement(_records(spark, folder))


def expire_landing_versions(spark: SparkSession, folder: str, keep: int = 1) -> DataFrame:
    """Load every upload in turn into a fresh warehouse, then expire the superseded versions."""
    return deliveries.load_and_expire(Warehouse.fresh(spark), _records(spark, folder), keep)


def erase_employees_from_backups(spark: SparkSession, folder: str, before: str = erasure.RETENTION_DATE) -> DataFrame:
    """Load every hires upload in turn with a daily snapshot, then erase employees last hired before a date everywhere."""
    records, wh = _records(spark, folder), Warehouse.fresh(spark)
    loaded = erasure.load_with_backups(wh, records)
    return erasure.erase_employees(wh, erasure.employees_hired_before(records, before, loaded))


def upload_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every uploaded file into a folder per upload and describe each file."""
    records = _records(spark, folder)
    write_upload_files(records, fresh_folder(spark, "upload-files"))
    return uploads.upload_file_manifest(records)


def _upload_files(spark, folder, upload_ids):
    records = _records(spark, folder).where(F.col("upload_id").isin(list(upload_ids)))
    return write_upload_files(records, fresh_folder(spark, "upload-files"))


def csv_typed_scan(spark: SparkSession, folder: str, upload_id: int = 13) -> DataFrame:
    """Typed rows of one departments upload, read from its rebuilt CSV files."""
    root = _upload_files(spark, folder, [upload_id])
    rows = read_typed_csv(spark, upload_folder(root, upload_id), landing_schema("departments"))
    return required_check(rows, LANDING_FIELDS["departments"], "departments")


def _latest_uploads(records: DataFrame) -> dict[str, int]:
    # One row per object: the bounded list of uploads to load.
    return {r["object"]: r["upload_id"] for r in records.groupBy("object").agg(F.max("upload_id").alias("upload_id")).collect()}


def load_landing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load each object's latest upload into a fresh warehouse; report each outcome."""
    records = _records(spark, folder)
    chosen = _latest_uploads(records)
    wh = Warehouse.fresh(spark)
    outcomes = [
        jobs.load_upload_records(wh, obj, records.where(F.col("upload_id") == chosen[obj]))
        for obj in LANDING_OBJECTS
        if obj in chosen
    ]
    return spark.createDataFrame(
        [(o.object, chosen[o.object], o.loaded, o.row_count) for o in outcomes],
        "object string, upload_id bigint, loaded boolean, row_count bigint",
    )


def load_hired_employees_upload(spark: SparkSession, folder: str, upload_id: int = 34) -> DataFrame:
    """Load one hired_employees upload into the landing table and return its rows;
    raise if any record does not fit."""
    records = _records(spark, folder).where(F.col("upload_id") == upload_id)
    wh = Warehouse.fresh(spark)
    outcome = jobs.load_upload_records(wh, "hired_employees", records)
    if not outcome.loaded:
        raise RuntimeError(f"upload {upload_id} did not load: {outcome.error}")
    return wh.landing("hired_employees")


# Files and snapshots ---------------------------------------------------------


def csv_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export hired_employees as header CSV files and read them back typed."""
    path = write_header_csv(_hires(spark, folder), fresh_folder(spark, "csv-export"))
    return read_header_csv(spark, path, landing_schema("hired_employees"))


def csv_infer_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export hired_employees as header CSV and read it back with inferred types,
    picking the input by key."""
    path = write_header_csv(_hires(spark, folder), fresh_folder(spark, "csv-export"))
    return read_inferred_csv(spark, {"hired_employees": path}, input_key="hired_employees", single_input=False)


def run_timestamp_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The jobs table with the run's start second in `__exec_ts__`."""
    return stamp.add_run_timestamp(_jobs(spark, folder), stamp.run_started_at())


def avro_snapshot_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write departments and an empty table of its schema to dated Avro snapshots
    and read both back, checking the non-null id."""
    root = fresh_folder(spark, "snapshots")
    day = avro.today_utc()
    fields = LANDING_FIELDS["departments"]
    empty = spark.createDataFrame([], landing_schema("departments"))
    back = []
    for name, df in (("departments", _departments(spark, folder)), ("departments_empty", empty)):
        snap = avro.snapshot_name(name, day)
        avro.write_snapshot(df, root, snap)
        back.append(required_check(avro.read_snapshot(spark, root, snap), fields, "departments"))
    return back[0].unionByName(back[1])


def backup_landing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the three landing tables to dated Avro snapshots; describe each."""
    tables = {obj: read_landing(spark, folder, obj) for obj in LANDING_OBJECTS}
    outcomes = jobs.backup_tables(tables, fresh_folder(spark, "snapshots"))
    failed = [f"{o.table_name}: {o.error}" for o in outcomes if o.error]
    if failed:
        raise RuntimeError("backup failed for " + "; ".join(failed))
    return spark.createDataFrame(
        [(o.table_name, o.snapshot, o.row_count, o.column_count) for o in outcomes],
        "table_name string, snapshot string, row_count bigint, column_count bigint",
    )


def build_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the reports tagged 'rdz' from the given tables as clustered tables in `rdz`."""
    tables = {obj: read_landing(spark, folder, obj) for obj in LANDING_OBJECTS}
    outcomes = jobs.build_reports(Warehouse.fresh(spark), "rdz", tables=tables)
    return spark.createDataFrame(
        [(o.report, o.row_count, o.cluster_columns) for o in outcomes],
        "report string, row_count bigint, cluster_columns string",
    )


def report_table_versions(spark: SparkSession, folder: str, years: tuple[int, ...] = (2019, 2020, 2021)) -> DataFrame:
    """Build the reports once per year in an empty report database and list the versions they leave."""
    tables = {obj: read_landing(spark, folder, obj) for obj in LANDING_OBJECTS}
    wh = Warehouse.fresh(spark, report_db=f"rdz_{run_id()}")
    for year in years:
        jobs.build_reports(wh, "rdz", year, tables)
    return jobs.report_versions(wh)
