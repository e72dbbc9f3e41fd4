"""Rebuild uploaded CSV files from their records.

A file's bytes are its records, each once, in record_no order. The rebuild is
range-partitioned on (upload_id, file_name, record_no), so a large file is
written by many tasks as ordered part files inside its own folder:

    <root>/upload_id=<U>/file_name=<name>/part-00000-...txt, part-00001-...

Concatenating a folder's parts in name order gives the file; CSV readers read
the folder as one input. No task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.operators.uploads import unique_records

FILE_KEYS = ["upload_id", "file_name", "record_no"]


def write_upload_files(records: DataFrame, root: str) -> str:
    """Write every file of `records` under `root`, one folder per upload and file.

    Records end with their own line end; the text writer adds a LF after each
    row, so the final LF of each record is dropped before writing and CR LF
    records keep their CR.
    """
    unique = unique_records(records)
    body = F.when(F.col("record").endswith("\n"), F.expr("substring(record, 1, length(record) - 1)")).otherwise(
        F.col("record")
    )
    (
        unique.repartitionByRange(*FILE_KEYS)
        .sortWithinPartitions(*FILE_KEYS)
        .select("upload_id", "file_name", body.alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .partitionBy("upload_id", "file_name")
        .text(root)
    )
    return root


def write_whole_files(records: DataFrame, root: str) -> str:
    """Write every file of `records` as one CSV file, in the folders that `write_upload_files` uses.

    A record without a line end runs into the next one, as in the file that
    was sent. One task writes a file, as one task reads it; rows are streamed,
    so memory doesn't bound a file's size.
    """
    before = Window.partitionBy("upload_id", "file_name").orderBy("record_no").rowsBetween(Window.unboundedPreceding, -1)
    line = F.coalesce(F.sum(F.col("record").endswith("\n").cast("bigint")).over(before), F.lit(0))
    parts = F.array_sort(F.collect_list(F.struct("record_no", "record")))
    lines = (
        unique_records(records)
        .withColumn("line", line)
        .groupBy("upload_id", "file_name", "line")
        .agg(F.array_join(F.transform(parts, lambda p: p["record"]), "").alias("text"))
    )
    (
        lines.sortWithinPartitions("upload_id", "file_name", "line")
        .select("upload_id", "file_name", F.regexp_replace("text", r"\n\z", "").alias("value"))
        .write.mode("errorifexists")
        .options(lineSep="\n", maxRecordsPerFile=0)
        .partitionBy("upload_id", "file_name")
        .text(root)
    )
    return root


def upload_folder(root: str, upload_id: int) -> str:
    """Glob of the file folders of one upload, readable as one CSV input."""
    return f"{root.rstrip('/')}/upload_id={upload_id}/*"
