"""A warehouse of Parquet catalog tables with safe replacement.

Every table is an external Parquet table whose location is a version folder:

    <root>/<database>.db/<table>/v-<time>-<run>/

Replacing a table writes the new rows, in full and through every check, to a
fresh version folder and only then points the catalog entry at it. A failed
load therefore never touches the old rows, a rerun gives the same table, and
earlier versions stay for rollback until they are expired. Readers see the
switch as one catalog update. Appends add files to the current version
through Spark's commit protocol, so a failed append adds nothing.

The folders alone are enough to open a warehouse: a table that the session's
catalog doesn't list is registered from its newest complete version. So jobs
may run as separate processes without a shared metastore.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.runtime import fresh_folder, run_id
from hrlake.schemas import LANDING_FIELDS, required_check, struct_type
from hrlake.sources.avro import complete_versions, latest_version, remove_folder

LANDING_DB = "sdz"
REPORT_DB = "rdz"


def new_version() -> str:
    return "v-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + run_id()


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


@dataclass
class Warehouse:
    """Landing and report databases under one root folder."""

    spark: SparkSession
    root: str
    landing_db: str = LANDING_DB
    report_db: str = REPORT_DB
    snapshots: str | None = None
    written: list[str] = field(default_factory=list)  # versions that this object wrote

    @classmethod
    def fresh(cls, spark: SparkSession, snapshots: str | None = None, report_db: str = REPORT_DB) -> "Warehouse":
        """A warehouse with a new root folder and empty landing tables.

        Its landing database is named `sdz_<run>`, so runs sharing a session
        never see each other's landing tables. Reports go to `report_db`
        (default `rdz`), where every build replaces the earlier contents.
        """
        return cls(spark, fresh_folder(spark, "warehouse"), f"{LANDING_DB}_{run_id()}", report_db, snapshots)

    # names and locations ----------------------------------------------------

    @property
    def snapshot_root(self) -> str:
        return self.snapshots or f"{self.root.rstrip('/')}/snapshots"

    def database(self, dataset: str) -> str:
        """Database holding a logical dataset: `sdz` is the landing database,
        `rdz` the report database, any other name is used as given."""
        return {LANDING_DB: self.landing_db, REPORT_DB: self.report_db}.get(dataset, dataset)

    def qualified(self, db: str, table: str) -> str:
        return f"`{db}`.`{table}`"

    def ensure_database(self, db: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root.rstrip('/')}/{db}.db'")

    def _new_location(self, db: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{db}.db/{table}/{new_version()}"

    def exists(self, db: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{db}.{table}") or self._register(db, table)

    def _register(self, db: str, table: str) -> bool:
        """List a table that another process wrote in this session's catalog; False if there is none."""
        try:
            path = latest_version(self.spark, f"{self.root.rstrip('/')}/{db}.db", table)
        except FileNotFoundError:
            return False
        self.ensure_database(db)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(db, table)} USING parquet LOCATION '{path}'")
        return True

    def table(self, db: str, table: str) -> DataFrame:
        self.exists(db, table)
        return self.spark.table(self.qualified(db, table))

    def row_count(self, db: str, table: str) -> int:
        return self.table(db, table).count() if self.exists(db, table) else 0

    def location(self, db: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(db, table)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def _table_type(self, db: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(db, table)}").collect()
        return next((r.data_type for r in rows if r.col_name == "Type"), "")

    # table operations ------------------------------------------------------

    def create_if_absent(self, db: str, table: str, fields: list[dict]) -> None:
        """Create an empty table with the declared schema; leave an existing one alone."""
        self.ensure_database(db)
        if self.exists(db, table):
            return
        schema = struct_type(fields)
        path = self._new_location(db, table)
        self.spark.createDataFrame([], schema).write.parquet(path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(db, table)} ({_ddl_columns(schema)}) "
            f"USING parquet LOCATION '{path}'"
        )

    def replace_rows(self, db: str, table: str, df: DataFrame) -> str:
        """Replace the table's rows with `df`, or fail and keep the old rows.

        The write is full width, so every column of every row is parsed and
        checked before the table changes.
        """
        self.ensure_database(db)
        path = self._new_location(db, table)
        df.write.mode("errorifexists").parquet(path)
        self.written.append(path)
        q = self.qualified(db, table)
        if self.exists(db, table):
            if self._table_type(db, table).upper() != "EXTERNAL":
                raise RuntimeError(f"{q} is not a versioned table of this warehouse")
            same_schema = [(f.name, f.dataType) for f in self.table(db, table).schema.fields] == [
                (f.name, f.dataType) for f in df.schema.fields
            ]
            if same_schema:
                self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
            else:
                # External table: dropping the entry removes no files.
                self.spark.sql(f"DROP TABLE {q}")
                self.spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")
        else:
            self.spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{db}.{table}")
        return path

    def read_version(self, db: str, table: str, path: str) -> None:
        """Let the table read another complete version with the same columns."""
        self.spark.sql(f"ALTER TABLE {self.qualified(db, table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{db}.{table}")

    def versions(self, db: str, table: str) -> dict[str, dt.datetime]:
        """Paths of a table's complete versions, oldest first, each with the time it was finished."""
        root = f"{self.root.rstrip('/')}/{db}.db"
        return {f"{root}/{table}/{v}": done for v, done in complete_versions(self.spark, root, table).items()}

    def expire_versions(self, db: str, table: str, keep: int = 1) -> list[str]:
        """Delete a table's superseded versions but for the `keep` newest; returns the deleted paths.

        Age plays no part. The version that the table reads always stays, and
        so does every version that this object did not write itself.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1, the current version")
        current = self.location(db, table).rsplit("/", 1)[-1]
        old = [p for p in list(self.versions(db, table))[:-keep] if p in self.written and not p.endswith(current)]
        for path in old:
            remove_folder(self.spark, path)
            self.written.remove(path)
        return old

    def append_rows(self, db: str, table: str, df: DataFrame) -> None:
        """Append `df` (same column names and types as the table) to the table."""
        current = self.table(db, table).schema
        got = [(f.name, f.dataType) for f in df.schema.fields]
        want = [(f.name, f.dataType) for f in current.fields]
        if got != want:
            raise ValueError(f"columns {got} do not match table {db}.{table} columns {want}")
        df.write.insertInto(self.qualified(db, table))
        self.spark.catalog.refreshTable(f"{db}.{table}")

    def write_clustered(self, db: str, table: str, df: DataFrame, keys: list[str]) -> str:
        """Store `df` organized by `keys`: range-partitioned so files hold disjoint
        key ranges, and sorted inside each file. A sort already in `df` is
        dropped by the optimizer under the repartition."""
        return self.replace_rows(db, table, df.repartitionByRange(*keys).sortWithinPartitions(*keys))

    def write_clustered_two_ways(self, db: str, table: str, df: DataFrame, first: str, second: str, files: int = 80) -> str:
        """Store `df` in `files` files so that a filter on either column alone skips most of them.

        Rows are cut into slabs of equal size by `first`, a number, and each slab
        into ranges of `second`. A value with very many rows is spread over slabs.
        """
        slabs = round(files**0.5)
        share = F.xxhash64(*df.columns) / F.lit(2.0**64) + 0.5  # places the rows of one value
        rank = F.col(first) + share
        cuts = df.select(rank.alias("rank")).approxQuantile("rank", [i / slabs for i in range(1, slabs)], 0.01)
        slab = sum((F.coalesce(rank >= F.lit(cut), F.lit(False)).cast("int") for cut in cuts), F.lit(0))
        return self.replace_rows(db, table, df.repartitionByRange(files, slab, second, share).sortWithinPartitions(first, second))

    # landing tables --------------------------------------------------------

    def landing(self, obj: str) -> DataFrame:
        return self.table(self.landing_db, obj)

    def landing_tables(self) -> dict[str, DataFrame]:
        return {obj: self.landing(obj) for obj in LANDING_FIELDS}

    def put_landing(self, obj: str, df: DataFrame) -> None:
        """Replace a landing table with `df`, checked against its declared schema."""
        self.create_if_absent(self.landing_db, obj, LANDING_FIELDS[obj])
        self.replace_rows(self.landing_db, obj, required_check(df, LANDING_FIELDS[obj], obj))
