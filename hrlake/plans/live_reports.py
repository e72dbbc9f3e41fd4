"""Keep both stored hiring reports current from what each upload changes.

A report row counts distinct hires, so losing one of several equal rows must
change nothing. For every distinct hire that a report counts, a log keeps how many
table rows it stems from, as changes per upload. Only the hires in an upload's
changes are looked up there; those that appear or vanish move the figures.

Landing tables, logs and figures are saved together after the reports are
stored. An upload whose work was stopped is done again from the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.functions.hire_time import hire_quarter, hire_time, hire_year
from hrlake.operators import reports
from hrlake.operators.bases import named_departments
from hrlake.plans.jobs import REPORTS
from hrlake.plans.merges import Merge, MergedTables, typed_uploads
from hrlake.plans.warehouse import Warehouse, new_version
from hrlake.schemas import LANDING_OBJECTS

HIRES = "employee_id BIGINT, name STRING, hire_date TIMESTAMP_NTZ, department STRING, job STRING, n BIGINT"
PAIRS = "hire_id BIGINT, hire_date TIMESTAMP_NTZ, dept_id BIGINT, n BIGINT"
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
BY_QUARTER = "department STRING, job STRING, Q1 BIGINT, Q2 BIGINT, Q3 BIGINT, Q4 BIGINT"
BY_DEPARTMENT = "dept_id BIGINT, total_hires BIGINT, in_year BIGINT"


class LiveReports:
    """The two reports of one year over merged landing tables."""

    def __init__(self, wh: Warehouse, tables: MergedTables, year: int = reports.DEFAULT_YEAR):
        self.wh, self.tables, self.year, self.spark = wh, tables, year, wh.spark
        self.state = tables.state.setdefault("reports", {"hires": [], "pairs": [], "quarters": [], "departments": []})

    def _read(self, name: str, schema: str) -> DataFrame:
        paths = self.state[name]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, name: str, df: DataFrame) -> str:
        path = f"{self.tables.root}/reports/{name}/{new_version()}"
        df.write.parquet(path)
        return path

    def _moved(self, name: str, schema: str, changes: DataFrame) -> DataFrame:
        """Add changes to a log; returns its keys that appear (`move` 1) or vanish (-1)."""
        keys = [c for c in changes.columns if c != "n"]
        log = self._read(name, schema)
        path = self._write(name, changes.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0"))
        new = self.spark.read.schema(schema).parquet(path)
        sides = new.select(*keys, F.lit(0).cast("long").alias("before"), "n").union(
            log.join(new.select(F.struct(*keys).alias("key")), F.struct(*keys).eqNullSafe(F.col("key")), "left_semi").select(*keys, "n", F.lit(0).cast("long"))
        )
        summed = sides.groupBy(*keys).agg(F.sum("before").alias("before"), F.sum("n").alias("n"))
        self.state[name] = [*self.state[name], path]
        move = (F.col("before") + F.col("n") > 0).cast("long") - (F.col("before") > 0).cast("long")
        return summed.select(*keys, move.alias("move")).where("move <> 0")

    def _sources(self, hires: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
        """The hires of the quarterly report that rows (with `n`) stand for, before equal ones are counted once."""
        dated = hires.where("datetime IS NOT NULL").withColumn("hire_date", hire_time("datetime")).where(hire_year("hire_date") == self.year)
        jobs = tables["jobs"].select(F.col("id").alias("job_key"), "job")
        joined = dated.join(named_departments(tables["departments"]), F.col("department_id") == F.col("_dept_key")).join(jobs, F.col("job_id") == F.col("job_key"), "left")
        return joined.select(F.col("id").alias("employee_id"), "name", "hire_date", "department", "job", "n")

    def _figures(self, obj: str, done: Merge, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> None:
        if obj == "hired_employees":
            sources = self._sources(done.changes, after)
            pairs = done.changes.select(F.col("id").alias("hire_id"), hire_time("datetime").alias("hire_date"), F.col("department_id").alias("dept_id"), "n")
            moved = self._moved("pairs", PAIRS, pairs)
            year = F.when(hire_year("hire_date") == self.year, F.col("move")).otherwise(0)
            self._add("departments", BY_DEPARTMENT, moved.select("dept_id", F.col("move").alias("total_hires"), year.alias("in_year")), ["dept_id"])
        else:  # hires that refer to a changed id are counted with the new names and no longer with the old ones
            refers = "department_id" if obj == "departments" else "job_id"
            hires = after["hired_employees"].join(done.changes.select(F.col("id").alias(refers)).distinct(), refers, "left_semi")
            sources = self._sources(hires.withColumn("n", F.lit(1).cast("long")), after).union(self._sources(hires.withColumn("n", F.lit(-1).cast("long")), before))
        moved = self._moved("hires", HIRES, sources)
        quarter = hire_quarter("hire_date")
        self._add("quarters", BY_QUARTER, moved.select("department", "job", *[F.when(quarter == i, F.col("move")).otherwise(0).alias(q) for i, q in enumerate(QUARTERS, 1)]), ["department", "job"])

    def _add(self, name: str, schema: str, moves: DataFrame, keys: list[str]) -> None:
        old = self._read(name, schema)
        figures = [c for c in old.columns if c not in keys]
        added = old.union(moves).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in figures])
        self.state[name] = [self._write(name, added.where(" OR ".join(f"{c} <> 0" for c in figures)))]

    def current(self, departments: DataFrame) -> dict[str, DataFrame]:
        """Both reports from the present figures."""
        above = reports.above_mean(self._read("departments", BY_DEPARTMENT), departments)
        return dict(zip(REPORTS, (self._read("quarters", BY_QUARTER), above)))

    def apply(self, upload_id: int, obj: str, rows: DataFrame) -> list[tuple]:
        """Merge one upload and bring both reports up to date; returns what changed in each."""
        before = {o: self.tables.table(o) for o in LANDING_OBJECTS}
        old = self.current(before["departments"])
        done = self.tables.merge(obj, rows)
        after = before | {obj: self.tables.table(obj)}
        changed = done.inserted_ids + done.updated_ids + done.deleted_ids > 0
        if changed:
            self._figures(obj, done, before, after)
        out = []
        for name, new in self.current(after["departments"]).items():
            counts = _compared(old[name], new, 2)
            db = self.wh.database("rdz")
            if counts.inserted + counts.updated + counts.deleted or not self.state.get("stored"):
                self.wh.write_clustered(db, name, new, list(REPORTS[name].cluster_by))
            out.append((upload_id, name, counts.inserted, counts.updated, counts.deleted, counts.row_count))
        self.state["stored"] = True
        self.tables.state["uploads"].append(upload_id)
        self.tables.save()
        return out


def _compared(old: DataFrame, new: DataFrame, keys: int):
    """Rows new in a report, changed and gone; a row is known by its first columns."""
    names = old.columns[:keys]
    figures = F.struct(*old.columns[keys:])
    none = F.lit(None).cast(old.select(figures.alias("f")).schema["f"].dataType)
    sides = old.select(*names, figures.alias("old"), none.alias("new")).union(new.select(*names, none, figures))
    rows = sides.groupBy(*names).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    tests = {"inserted": "old IS NULL", "updated": "old <> new", "deleted": "new IS NULL", "row_count": "new IS NOT NULL"}
    return rows.agg(*[F.count_if(F.expr(test)).alias(name) for name, test in tests.items()]).first()


def refresh_reports(live: LiveReports, records: DataFrame) -> DataFrame:
    """Apply every loadable upload that isn't applied yet, in delivery order; one row per upload and report."""
    turns, typed = typed_uploads(records)
    out = []
    for turn in (t for t in turns if t.upload_id not in live.tables.state["uploads"]):
        out += live.apply(turn.upload_id, turn.object, typed[turn.object].where(F.col("upload_id") == turn.upload_id))
    return live.spark.createDataFrame(out, "upload_id bigint, report string, inserted bigint, updated bigint, deleted bigint, row_count bigint")
