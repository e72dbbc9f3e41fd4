"""The warehouse jobs: load uploads, back up, restore, and build the reports.

Each job handles its tables one by one and independently: one table's
failure is recorded in its outcome and the others proceed, as separate
per-table tasks would. Per-table outcomes are small records returned to the
caller; all row work happens in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.operators import reports, uploads
from hrlake.plans.warehouse import Warehouse
from hrlake.schemas import LANDING_FIELDS, landing_schema, required_check
from hrlake.sources import avro
from hrlake.sources.csv_files import read_typed_csv


@dataclass
class LoadOutcome:
    object: str
    loaded: bool
    row_count: int
    error: str | None = None


@dataclass
class BackupOutcome:
    table_name: str
    snapshot: str
    row_count: int
    column_count: int
    error: str | None = None


@dataclass
class RestoreOutcome:
    table_name: str
    rows_before: int
    rows_after: int
    error: str | None = None


@dataclass
class ReportOutcome:
    report: str
    row_count: int
    cluster_columns: str


@dataclass(frozen=True)
class ReportSpec:
    build: Callable[[Mapping[str, DataFrame], int], DataFrame]
    cluster_by: tuple[str, ...]
    tags: tuple[str, ...] = field(default_factory=tuple)
    dataset: str | None = "rdz"


# A tag value that means "no tag": select every report.
NO_TAG = "<NA>"


def report_dataset(custom: str | None, default: str = "sdz") -> str:
    """Dataset a report is stored in: its own dataset name, trimmed, or else the default."""
    return custom.strip() if custom is not None else default


# The stored reports: name -> definition, clustering keys and tags.
REPORTS: dict[str, ReportSpec] = {
    "rdz_new_hires_qtr": ReportSpec(
        lambda t, y: reports.hires_per_quarter(t["hired_employees"], t["departments"], t["jobs"], y),
        ("department", "job"),
        ("rdz",),
    ),
    "rdz_total_hires_above_mean": ReportSpec(
        lambda t, y: reports.departments_above_mean(t["hired_employees"], t["departments"], y),
        ("department",),
        ("rdz",),
    ),
}


def _message(exc: Exception) -> str:
    return (str(exc).strip().splitlines() or [type(exc).__name__])[0][:500]


def _rejected(wh: Warehouse, obj: str, exc: PySparkException) -> LoadOutcome:
    """The outcome of an upload whose records don't fit; any other error is raised again.

    All checks of records end in `raise_error`. A full disk, a lost executor or
    a missing file says nothing about the upload, so it mustn't look like a bad one.
    """
    if exc.getCondition() != "USER_RAISED_EXCEPTION":
        raise exc
    return LoadOutcome(obj, False, wh.row_count(wh.landing_db, obj), _message(exc))


def load_upload(wh: Warehouse, obj: str, paths: str | Sequence[str]) -> LoadOutcome:
    """Truncate-and-load one landing table from headerless CSV files.

    The table is created empty with its declared schema if absent. The typed
    read fails on any misfit record and the required-column check fails on a
    NULL id; both run inside the full-width staged write, so the table changes
    only when the whole upload loads.
    """
    fields = LANDING_FIELDS[obj]
    wh.create_if_absent(wh.landing_db, obj, fields)
    try:
        rows = required_check(read_typed_csv(wh.spark, paths, landing_schema(obj)), fields, obj)
        wh.replace_rows(wh.landing_db, obj, rows)
    except PySparkException as exc:
        return _rejected(wh, obj, exc)
    return LoadOutcome(obj, True, wh.row_count(wh.landing_db, obj))


def load_upload_records(wh: Warehouse, obj: str, records: DataFrame) -> LoadOutcome:
    """Truncate-and-load one landing table from an upload given as CSV records
    (one row per record, as in `upload_records`).

    Each record (file_name, record_no) counts once and is parsed on its own,
    so files may mix LF and CR LF line ends. Records are checked against the
    object's declared schema while the staged write runs: a bad record or a
    NULL id fails the write and the table keeps its old rows.
    """
    fields = LANDING_FIELDS[obj]
    wh.create_if_absent(wh.landing_db, obj, fields)
    try:
        checked = uploads.checked_records(records.withColumn("object", F.lit(obj)))
        rows = required_check(uploads.typed_rows(checked, obj, fail_on_problem=True), fields, obj)
        wh.replace_rows(wh.landing_db, obj, rows)
    except PySparkException as exc:
        return _rejected(wh, obj, exc)
    return LoadOutcome(obj, True, wh.row_count(wh.landing_db, obj))


def load_all(wh: Warehouse, upload_paths: Mapping[str, str | Sequence[str]]) -> list[LoadOutcome]:
    """Load every object's upload; each is tried, whatever happened to the others.

    An upload that doesn't fit is an outcome. Failures of the job itself are
    raised together at the end.
    """
    outcomes, failures = [], []
    for obj, paths in upload_paths.items():
        try:
            outcomes.append(load_upload(wh, obj, paths))
        except Exception as exc:
            exc.add_note(f"while loading {obj}")
            failures.append(exc)
    if failures:
        raise ExceptionGroup("some loads could not run", failures)
    return outcomes


def backup_tables(
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]], snapshot_root: str, day: str | None = None
) -> list[BackupOutcome]:
    """Write each table to snapshot `<table>-<day>` (one shared day) and read it back.

    A table may be given as a function returning it, so a table that cannot
    be read fails only its own backup.
    """
    day = day or avro.today_utc()
    out = []
    for name, source in tables.items():
        snap = avro.snapshot_name(name, day)
        try:
            df = source() if callable(source) else source
            avro.write_snapshot(df, snapshot_root, snap)
            back = avro.read_snapshot(df.sparkSession, snapshot_root, snap)
            out.append(BackupOutcome(name, snap, back.count(), len(back.columns)))
        except Exception as exc:
            out.append(BackupOutcome(name, snap, 0, 0, _message(exc)))
    return out


def backup_all(wh: Warehouse, day: str | None = None) -> list[BackupOutcome]:
    """Back up the three landing tables of the warehouse; reports are not backed up."""
    tables = {obj: (lambda obj=obj: wh.landing(obj)) for obj in LANDING_FIELDS}
    return backup_tables(tables, wh.snapshot_root, day)


def restore_table(wh: Warehouse, obj: str, day: str | None = None, mode: str = "append") -> RestoreOutcome:
    """Restore one landing table from snapshot `<obj>-<day>`.

    `mode='append'` (the default) adds the snapshot rows to the live table;
    `mode='overwrite'` replaces its rows, only after the snapshot has been
    read and checked. A missing snapshot, a type mismatch or a NULL id fails
    this table and leaves it untouched.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    fields = LANDING_FIELDS[obj]
    before = wh.row_count(wh.landing_db, obj)
    try:
        snap = avro.read_snapshot(wh.spark, wh.snapshot_root, avro.snapshot_name(obj, day))
        declared = [(f.name, f.dataType) for f in landing_schema(obj).fields]
        stored = [(f.name, f.dataType) for f in snap.schema.fields]
        if stored != declared:
            raise ValueError(f"snapshot columns {stored} do not match {obj} columns {declared}")
        rows = required_check(snap, fields, obj)
        wh.create_if_absent(wh.landing_db, obj, fields)
        if mode == "append":
            wh.append_rows(wh.landing_db, obj, rows)
        else:
            wh.replace_rows(wh.landing_db, obj, rows)
    except Exception as exc:
        return RestoreOutcome(obj, before, wh.row_count(wh.landing_db, obj), _message(exc))
    return RestoreOutcome(obj, before, wh.row_count(wh.landing_db, obj))


def restore_all(wh: Warehouse, day: str | None = None, mode: str = "append") -> list[RestoreOutcome]:
    """Restore all three landing tables; each succeeds or fails on its own."""
    return [restore_table(wh, obj, day, mode) for obj in LANDING_FIELDS]


def select_reports(tag: str | None) -> list[str]:
    """Reports carrying `tag`; no tag (None or "<NA>") selects all."""
    return [name for name, spec in REPORTS.items() if tag is None or tag == NO_TAG or tag in spec.tags]


def build_report(
    wh: Warehouse, name: str, year: int = reports.DEFAULT_YEAR, tables: Mapping[str, DataFrame] | None = None
) -> ReportOutcome:
    """Rebuild one stored report in full; a failed build keeps the earlier table."""
    spec = REPORTS[name]
    src = tables if tables is not None else wh.landing_tables()
    db = wh.database(report_dataset(spec.dataset))
    wh.write_clustered(db, name, spec.build(src, year), list(spec.cluster_by))
    return ReportOutcome(name, wh.row_count(db, name), ",".join(spec.cluster_by))


def build_reports(
    wh: Warehouse,
    tag: str | None = "rdz",
    year: int = reports.DEFAULT_YEAR,
    tables: Mapping[str, DataFrame] | None = None,
) -> list[ReportOutcome]:
    """Rebuild the selected reports in full as clustered tables of the report database.

    Landing tables come from the warehouse unless given. A failed build keeps
    the earlier report table.
    """
    src = tables if tables is not None else wh.landing_tables()
    return [build_report(wh, name, year, src) for name in select_reports(tag)]


def report_versions(wh: Warehouse) -> DataFrame:
    """Every stored version of every report: number, time finished, rows, and whether the table reads it."""
    rows = []
    for name, spec in REPORTS.items():
        versions = wh.versions(wh.database(report_dataset(spec.dataset)), name)
        if not versions:
            continue
        counts = avro.rows_by_version(wh.spark.read.parquet(*versions))
        for number, (path, finished) in enumerate(versions.items(), 1):
            rows.append((name, number, finished, counts.get(path.rsplit("/", 1)[-1], 0), number == len(versions)))
    return wh.spark.createDataFrame(
        rows, "report string, version bigint, built_at timestamp, row_count bigint, current boolean"
    )


def disaster_recovery(wh: Warehouse, day: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Recreate the landing tables from one day's snapshots and rebuild the
    quarterly report from them; returns the stored report's rows.

    The landing tables are created with their declared schemas if absent and
    the snapshots appended into them, as the restore job does.
    """
    for obj, fields in LANDING_FIELDS.items():
        wh.create_if_absent(wh.landing_db, obj, fields)
    failed = [o for o in restore_all(wh, day, "append") if o.error]
    if failed:
        raise RuntimeError("restore failed: " + "; ".join(f"{o.table_name}: {o.error}" for o in failed))
    build_report(wh, "rdz_new_hires_qtr", year)
    return wh.table(wh.report_db, "rdz_new_hires_qtr")


def changes_since_snapshot(wh: Warehouse, day: str) -> DataFrame:
    """The records in which the landing tables differ from the snapshots of a day.

    Equal rows pair one to one. One row per table and id with rows left over:
    table_name, id, only_in_snapshot and only_in_table.
    """
    out = []
    for obj in LANDING_FIELDS:
        columns = landing_schema(obj).names
        snap, one = avro.read_snapshot(wh.spark, wh.snapshot_root, avro.snapshot_name(obj, day)), F.lit(1).cast("long")
        sides = snap.select(*columns, (-one).alias("n")).union(wh.landing(obj).select(*columns, one))
        left = sides.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")
        out.append(left.groupBy(F.lit(obj).alias("table_name"), "id").agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("only_in_snapshot"), F.sum(F.greatest("n", F.lit(0))).alias("only_in_table")))
    return reduce(DataFrame.union, out)
