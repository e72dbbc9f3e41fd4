"""Erase employees from a landing table, its older versions and every snapshot of it.

Deleting rows from the live table isn't enough: an older version or a restore
would bring them back. So every stored copy that holds an erased id is written
anew without it. The clean copy is a complete version of its own whose name
sorts right behind the old one, so readers find either the old or the clean
copy, whole. Only then is the old one removed. After a stop, a rerun removes
old copies that already have a clean one and goes on with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_time
from hrlake.operators.history import delivered_uploads
from hrlake.operators.uploads import checked_records, rows_by_upload, typed_rows
from hrlake.plans.warehouse import Warehouse
from hrlake.runtime import fresh_folder, run_id
from hrlake.schemas import landing_schema
from hrlake.sources import avro

HIRES = "hired_employees"
RETENTION_DATE = "2020-10-01 00:00:00"


def load_with_backups(wh: Warehouse, records: DataFrame) -> list[int]:
    """Load every loadable upload of hires in delivery order, each followed by a snapshot of its day.

    Returns the ids of these uploads.
    """
    records = records.where(F.col("object") == HIRES)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("uploaded_at") / 86_400).cast("int"))  # in UTC
    delivered = delivered_uploads(records).orderBy("turn").select("upload_id", day.alias("day")).collect()  # one row per upload
    for upload in delivered:
        checked = checked_records(records.where(F.col("upload_id") == upload["upload_id"]))
        wh.put_landing(HIRES, typed_rows(checked, HIRES, fail_on_problem=True))
        wh.written.append(avro.write_snapshot(wh.landing(HIRES), wh.snapshot_root, avro.snapshot_name(HIRES, upload["day"])))
    return [upload["upload_id"] for upload in delivered]


def employees_hired_before(records: DataFrame, before: str = RETENTION_DATE, loadable: list[int] | None = None) -> DataFrame:
    """Ids whose latest hire time in all loadable uploads is earlier than `before` (UTC).

    Ids without any hire time are left out. The records stay as they are, so a
    rerun finds the same ids, however far an earlier run has come. Give the ids
    of the `loadable` uploads if they are known, or all records are checked for them.
    """
    records = records.where(F.col("object") == HIRES)
    if loadable is None:
        hires = rows_by_upload(records, HIRES).join(delivered_uploads(records).select("upload_id"), "upload_id")
    else:
        hires = rows_by_upload(records.where(F.col("upload_id").isin(loadable)), HIRES)
    latest = hires.groupBy("id").agg(F.max(hire_time("datetime")).alias("latest"))
    return latest.where(F.col("latest") < F.lit(before).cast("timestamp_ntz")).select("id")


def _stored(wh: Warehouse) -> dict[str, list[str]]:
    """The paths of all complete versions, oldest first, of the live table and of each of its snapshots."""
    found = {HIRES: list(wh.versions(wh.landing_db, HIRES))}
    for name in avro.snapshot_names(wh.spark, wh.snapshot_root, HIRES):
        found[name] = [f"{wh.snapshot_root.rstrip('/')}/{name}/{v}" for v in avro.complete_versions(wh.spark, wh.snapshot_root, name)]
    return {name: paths for name, paths in found.items() if paths}


def _folder(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _in_use(wh: Warehouse, copies: dict[str, list[str]]) -> dict[str, str]:
    """The version that readers of each copy get: the table's own, and the newest of a snapshot."""
    live = _folder(wh.location(wh.landing_db, HIRES))
    return {name: next((p for p in paths if name == HIRES and _folder(p) == live), paths[-1]) for name, paths in copies.items()}


def _read(wh: Warehouse, name: str, paths: list[str]) -> DataFrame:
    return wh.spark.read.parquet(*paths) if name == HIRES else wh.spark.read.format(avro.AVRO).load(paths)


def _counts(wh: Warehouse, copies: dict[str, list[str]], ids: DataFrame | None = None) -> dict[str, int]:
    """Rows per version, or only those with one of `ids`: one job for the table, one for all snapshots."""
    counts = {}
    for names in ([HIRES], [name for name in copies if name != HIRES]):
        paths = [path for name in names for path in copies.get(name, [])]
        if paths:
            rows = _read(wh, names[0], paths).select("id", F.col("_metadata.file_path").alias("file"))
            found = avro.rows_by_version(rows if ids is None else rows.join(ids, "id", "left_semi"), "file")
            counts |= {path: found.get(_folder(path), 0) for path in paths}
    return counts


def erase_employees(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Remove every row with one of `ids` from all stored copies of the hires table.

    One row per copy that can be read or restored: copy, rows_before and
    rows_after. Copies without such rows aren't touched. Old copies that this
    warehouse object didn't write aren't deleted: the job then puts all clean
    copies in place and fails, naming the folders that their owner must delete.
    """
    list_path = fresh_folder(wh.spark, "erased-ids")
    ids.select("id").distinct().write.parquet(list_path)
    try:
        return _erase(wh, wh.spark.read.schema("id bigint").parquet(list_path))
    finally:
        avro.remove_folder(wh.spark, list_path)


def _erase(wh: Warehouse, ids: DataFrame) -> DataFrame:
    copies = _stored(wh)
    rows, hits, used = _counts(wh, copies), _counts(wh, copies, ids), _in_use(wh, copies)
    before = {name: rows[path] for name, path in used.items()}
    left = []
    for name, paths in copies.items():
        for path in [p for p in paths if hits[p]]:
            clean = next((p for p in paths if p.startswith(f"{path}-")), None)  # from a run that was stopped
            if clean is None:
                clean = f"{path}-{run_id()}"
                kept = _read(wh, name, [path]).join(ids, "id", "left_anti").select(landing_schema(HIRES).names)
                kept.write.format("parquet" if name == HIRES else avro.AVRO).save(clean)
                wh.written.append(clean)
            if path == used[name] and name == HIRES:
                wh.read_version(wh.landing_db, HIRES, clean)
                used[name] = clean
            if path in wh.written:
                avro.remove_folder(wh.spark, path)
                wh.written.remove(path)
            else:
                left.append(path)
    if left:
        raise RuntimeError("clean copies are in place, but these older ones still hold erased employees: " + ", ".join(left))
    copies = _stored(wh)
    rows, used = _counts(wh, copies), _in_use(wh, copies)
    return wh.spark.createDataFrame([(name, n, rows[used[name]]) for name, n in before.items()], "copy string, rows_before bigint, rows_after bigint")
