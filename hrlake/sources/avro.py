"""Dated Avro snapshots of tables.

A snapshot is a folder named `<table>-<YYYY-MM-DD>` under a snapshot root.
Each backup writes a new version inside it, named so versions sort by time;
a reader takes the newest complete version (one with a `_SUCCESS` marker).
So a second backup on the same day replaces the first for every reader, a
failed backup leaves the earlier one readable, and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.runtime import run_id

# Spark's bundled Avro file format, addressed by class name: the short name
# 'avro' needs the separate spark-avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def today_utc() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def snapshot_name(table: str, day: str | dt.date | None = None) -> str:
    """`<last part of the table id>-<YYYY-MM-DD>`."""
    if day is None:
        day = today_utc()
    if isinstance(day, dt.date):
        day = day.isoformat()
    return f"{table.split('.')[-1]}-{day}"


def _version_label() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v-{stamp}-{run_id()}"


def write_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Write all rows of `df` as a new version of snapshot `name`; returns its path."""
    path = f"{root.rstrip('/')}/{name}/{_version_label()}"
    df.write.mode("errorifexists").format(AVRO).save(path)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, root: str, name: str) -> str:
    """Path of the newest complete version of snapshot `name`; error if none exists."""
    folder, fs = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(folder):
        raise FileNotFoundError(f"no snapshot {name} under {root}")
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()), reverse=True
    )
    for v in versions:
        path = f"{root.rstrip('/')}/{name}/{v}"
        marker, _ = _hadoop_fs(spark, f"{path}/_SUCCESS")
        if fs.exists(marker):
            return path
    raise FileNotFoundError(f"snapshot {name} under {root} has no complete version")


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of snapshot `name`, with the schema stored in its Avro files."""
    return spark.read.format(AVRO).load(latest_version(spark, root, name))


def complete_versions(spark: SparkSession, root: str, name: str) -> dict[str, dt.datetime]:
    """The complete versions of `name` under `root`, oldest first, each with the time it was finished."""
    folder, fs = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    found = {}
    for s in sorted(fs.listStatus(folder), key=lambda s: s.getPath().getName()) if fs.exists(folder) else []:
        marker, _ = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}/{s.getPath().getName()}/_SUCCESS")
        if fs.exists(marker):
            done = fs.getFileStatus(marker).getModificationTime() / 1000
            found[s.getPath().getName()] = dt.datetime.fromtimestamp(done, dt.timezone.utc)
    return found


def snapshot_names(spark: SparkSession, root: str, table: str) -> list[str]:
    """The names of all snapshots of `table` under `root`, by day."""
    folder, fs = _hadoop_fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []
    return sorted(name for name in names if re.fullmatch(re.escape(table) + r"-\d{4}-\d{2}-\d{2}", name))


def rows_by_version(rows: DataFrame, file: str = "_metadata.file_path") -> dict[str, int]:
    """Rows per version folder of a scan over several versions; a version without rows is missing."""
    files = rows.groupBy(F.col(file).alias("file")).count()  # so that a path is taken apart once a file, not once a row
    version = F.element_at(F.split("file", "/"), -2)
    return {r["version"]: r["rows"] for r in files.groupBy(version.alias("version")).agg(F.sum("count").alias("rows")).collect()}


def remove_folder(spark: SparkSession, path: str) -> None:
    folder, fs = _hadoop_fs(spark, path)
    fs.delete(folder, True)


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot under `root`: its table, day, number of complete versions,
    and the rows of the newest one (the version a restore reads).

    The folder listing is metadata on the driver; one Spark job per table
    counts the rows of all its snapshots.
    """
    folder, fs = _hadoop_fs(spark, root)
    found = defaultdict(list)
    for s in sorted(fs.listStatus(folder), key=lambda s: s.getPath().getName()) if fs.exists(folder) else []:
        name = s.getPath().getName()
        dated = re.fullmatch(r"(.+)-(\d{4}-\d{2}-\d{2})", name)
        versions = list(complete_versions(spark, root, name)) if dated and s.isDirectory() else []
        if versions:
            found[dated[1]].append((name, dt.date.fromisoformat(dated[2]), versions))
    rows = []
    for table, snapshots in found.items():
        newest = [f"{root.rstrip('/')}/{name}/{versions[-1]}" for name, _, versions in snapshots]
        counts = rows_by_version(spark.read.format(AVRO).load(newest))
        rows += [(name, table, day, len(versions), counts.get(versions[-1], 0)) for name, day, versions in snapshots]
    return spark.createDataFrame(
        rows, "snapshot string, table_name string, day date, versions bigint, row_count bigint"
    )
