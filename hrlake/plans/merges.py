"""Landing tables that take a new upload by rewriting only the files it changes.

A table is a list of Parquet files, each with the smallest id in it; a file holds
all rows of its ids up to the smallest id of the next one. A merge compares the
upload with the table row by row, writes new files for the id ranges that
differ, and keeps all others. The list of files is saved last, as one new
version, so a failed or stopped merge changes nothing.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.functions.ranges import range_of
from hrlake.operators.history import delivered_uploads
from hrlake.operators.uploads import rows_by_upload
from hrlake.plans.warehouse import new_version
from hrlake.runtime import fresh_folder
from hrlake.schemas import LANDING_OBJECTS, landing_schema
from hrlake.sources.avro import latest_version

ROWS_PER_FILE = 1_000_000


@dataclass
class Merge:
    """What a merge found: ids by what became of them, the table's rows afterwards, and the rows that differ.

    `changes` has the table's columns and `n`: how many more equal rows the table has now, negative if fewer.
    """

    inserted_ids: int
    updated_ids: int
    deleted_ids: int
    unchanged_ids: int
    row_count: int
    changes: DataFrame


@dataclass
class MergedTables:
    """The landing tables under one folder, and whatever else is saved together with them."""

    spark: SparkSession
    root: str
    rows_per_file: int = ROWS_PER_FILE
    state: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        try:
            saved = self.spark.read.text(latest_version(self.spark, self.root, "state"), wholetext=True).first()
            self.state = json.loads(saved.value)
        except FileNotFoundError:
            self.state = {"uploads": [], "files": {obj: [] for obj in LANDING_OBJECTS}}

    def save(self) -> None:
        """Make the present state the one that is opened next."""
        text = self.spark.createDataFrame([(json.dumps(self.state),)], "value string")
        text.coalesce(1).write.text(f"{self.root}/state/{new_version()}")

    def table(self, obj: str) -> DataFrame:
        paths = [path for path, _ in self.state["files"][obj]]
        return self.spark.read.schema(landing_schema(obj)).parquet(*paths) if paths else self.spark.createDataFrame([], landing_schema(obj))

    def merge(self, obj: str, rows: DataFrame) -> Merge:
        """Bring a table to exactly `rows`, repeats included. `save` makes it last."""
        columns = landing_schema(obj).names
        new, old = (F.struct(F.lit(a).alias("new"), F.lit(b).alias("old")) for a, b in ((1, 0), (0, 1)))
        sides = rows.select(*columns, new.alias("side")).union(self.table(obj).select(*columns, old.alias("side")))
        counted = sides.groupBy(*columns).agg(F.sum("side.new").alias("new"), F.sum("side.old").alias("old"))
        path = f"{self.root}/changes/{new_version()}"
        counted.where("new <> old").select(*columns, (F.col("new") - F.col("old")).alias("n")).write.parquet(path)
        changes = self.spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in landing_schema(obj))}, n bigint").parquet(path)
        by_id = counted.groupBy("id").agg(F.sum("new").alias("new"), F.sum("old").alias("old"), F.every(F.col("new") == F.col("old")).alias("same"))
        kinds = {"inserted_ids": "old = 0", "updated_ids": "new > 0 AND old > 0 AND NOT same", "deleted_ids": "new = 0", "unchanged_ids": "same"}
        totals = by_id.agg(*[F.count_if(F.expr(test)).alias(name) for name, test in kinds.items()], F.coalesce(F.sum("new"), F.lit(0)).alias("row_count")).first()
        if totals.inserted_ids + totals.updated_ids + totals.deleted_ids:
            self._rewrite(obj, rows.select(*columns), changes, totals.row_count)
        return Merge(**totals.asDict(), changes=changes)

    def _rewrite(self, obj: str, rows: DataFrame, changes: DataFrame, row_count: int) -> None:
        files = sorted(self.state["files"][obj], key=lambda f: f[1])
        part = range_of([first for _, first in files[1:]], F.col("id"))
        touched = {r.part for r in changes.select(part.alias("part")).distinct().collect()}  # numbers of files
        path = f"{self.root}/{obj}/{new_version()}"
        wanted = rows.withColumn("part", part).where(F.col("part").isin(*touched))
        wanted.repartitionByRange(math.ceil(row_count / self.rows_per_file) or 1, "part", "id").sortWithinPartitions("part", "id").write.partitionBy("part").parquet(path)
        written = self.spark.read.schema("id BIGINT, part INT").parquet(path).groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min("id").alias("first"))
        kept = [f for i, f in enumerate(files) if i not in touched]
        self.state["files"][obj] = sorted([*kept, *([r.path, r.first] for r in written.collect())], key=lambda f: f[1])


def typed_uploads(records: DataFrame) -> tuple[list, dict[str, DataFrame]]:
    """The loadable uploads in delivery order, and their typed rows by object; each record is parsed once."""
    spark, turns = records.sparkSession, delivered_uploads(records).orderBy("turn").collect()  # one row per upload
    found = {}
    for obj in {t.object for t in turns}:
        path = fresh_folder(spark, f"typed-{obj}")
        chosen = F.col("upload_id").isin(*[t.upload_id for t in turns if t.object == obj])
        rows_by_upload(records.where(chosen), obj).write.partitionBy("upload_id").parquet(path)
        found[obj] = spark.read.parquet(path)
    return turns, found


def merge_uploads(tables: MergedTables, records: DataFrame) -> DataFrame:
    """Merge every loadable upload into its landing table, in delivery order; one row per upload.

    Uploads that `tables` already holds are left out, so a rerun goes on where the last one stopped.
    """
    turns, typed = typed_uploads(records)
    out = []
    for turn in (t for t in turns if t.upload_id not in tables.state["uploads"]):
        done = tables.merge(turn.object, typed[turn.object].where(F.col("upload_id") == turn.upload_id))
        tables.state["uploads"].append(turn.upload_id)
        tables.save()
        out.append((turn.upload_id, turn.object, done.inserted_ids, done.updated_ids, done.deleted_ids, done.unchanged_ids, done.row_count))
    return tables.spark.createDataFrame(out, "upload_id bigint, object string, inserted_ids bigint, updated_ids bigint, deleted_ids bigint, unchanged_ids bigint, row_count bigint")
