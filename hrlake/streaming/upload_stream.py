"""Keep upload verdicts, landing tables and the quarterly report current from a
stream of upload records.

Records arrive in delivery order; the records of one upload may come in any
order and over several micro-batches, and rows captured twice arrive twice.
Each micro-batch counts only records that no earlier one staged for the same
uploads, so copies count once and a record is never too late.

Each micro-batch (in `foreachBatch`):

1. appends its records, parsed and checked, to a staging folder partitioned
   by upload_id, and its new records per file to a log partitioned by batch.
   Records are staged where they lie, copies too, and only their keys are
   shuffled to count them. Both folders only grow; a batch replayed after a
   restart appends identical rows. Readers collapse all copies;
2. for each object, finds the latest complete and loadable upload and, if it
   is not yet the table's source (kept as a table property), replaces that
   landing table with its rows read from its staging partition; then
   rebuilds the quarterly report.

So a micro-batch writes no more than what arrived with it. Once in
`SUM_EVERY` batches the log is summed up in a table of one row per file;
readers add the log entries of later batches to it. Verdicts are computed from
both when they are asked for.

An upload is complete once a later upload has begun to arrive, or when the
input is exhausted (`finish`). The stream's checkpoint and staging folder
live under one state folder in shared storage and the tables in the
warehouse, so a restarted job resumes where it stopped; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hrlake.operators.reports import DEFAULT_YEAR
from hrlake.operators.uploads import record_problem, typed_rows, with_fields
from hrlake.plans import jobs
from hrlake.plans.warehouse import Warehouse
from hrlake.schemas import LANDING_OBJECTS

UPLOAD_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("object", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

FILE_COUNTS_TABLE = "upload_file_counts"
FILE_KEYS = ["upload_id", "object", "uploaded_at", "file_name"]
FILE_COUNTS_SCHEMA = "upload_id BIGINT, object STRING, uploaded_at TIMESTAMP, file_name STRING, records BIGINT, bad_records BIGINT"
STAGING_SCHEMA = (
    "object STRING, uploaded_at TIMESTAMP, file_name STRING, record_no BIGINT, _vals ARRAY<STRING>, problem STRING, "
    "batch_id BIGINT, upload_id BIGINT"
)
SUM_EVERY = 20
SOURCE_PROPERTY = "hrlake.source_upload_id"
REPORT = "rdz_new_hires_qtr"


def upload_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upload records arriving as Parquet files under `path` (any depth)."""
    reader = spark.readStream.schema(UPLOAD_RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


class UploadStream:
    """The streaming upload processor for one warehouse."""

    def __init__(self, wh: Warehouse, state_root: str, year: int = DEFAULT_YEAR):
        self.wh = wh
        self.spark = wh.spark
        self.state = state_root.rstrip("/")
        self.year = year
        self._finishing = False

    @property
    def staging(self) -> str:
        return f"{self.state}/staging"

    @property
    def count_log(self) -> str:
        return f"{self.state}/file-counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/checkpoint"

    # stream ----------------------------------------------------------------

    def start(self, records: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run(self, records: DataFrame) -> None:
        """Process everything available now, then treat the input as complete."""
        query = self.start(records, available_now=True)
        query.awaitTermination()
        self.finish()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        checked = (
            with_fields(batch)
            .withColumn("problem", record_problem())
            .select("upload_id", "object", "uploaded_at", "file_name", "record_no", "_vals", "problem")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        checked.write.mode("append").partitionBy("upload_id").parquet(self.staging)
        touched = [row[0] for row in batch.select("upload_id").distinct().collect()]
        self._add_file_counts(self._new_record_counts(touched, batch_id), batch_id)
        self.refresh()

    def _new_record_counts(self, touched: list[int], batch_id: int) -> DataFrame:
        """Per file, the records of a staged batch that no earlier batch staged, each once, however late they come.

        Only the keys of the staged uploads that the batch touches are read. What
        the same batch staged before a restart doesn't count as earlier.
        """
        staged = self.spark.read.schema(STAGING_SCHEMA).parquet(self.staging)
        staged = staged.where(F.coalesce(F.col("upload_id").isin(touched), F.lit(True)) & (F.col("batch_id") <= batch_id))
        records = staged.groupBy(*FILE_KEYS, "record_no").agg(
            F.min("batch_id").alias("first_batch"), F.max(F.col("problem").isNotNull()).alias("bad")
        )
        return (
            records.where(F.col("first_batch") == batch_id)
            .groupBy(*FILE_KEYS)
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("bad_records"))
        )

    def _add_file_counts(self, batch_counts: DataFrame, batch_id: int) -> None:
        """Log one micro-batch's records per file, and sum the log up if that is due.

        The table of sums also holds the id of the last batch in it, stored in
        its rows so that both change together. A batch replayed after that is
        already included, and readers skip its log entries.
        """
        tagged = batch_counts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(self.count_log)
        summed = self._summed_up_to()
        if summed is None or batch_id - summed >= SUM_EVERY:
            counts = self.file_counts().withColumn("last_batch_id", F.lit(batch_id).cast("bigint"))
            self.wh.replace_rows(self.wh.landing_db, FILE_COUNTS_TABLE, counts)

    def _summed_up_to(self) -> int | None:
        """The last batch in the table of sums; -1 if no record had come by then, None before the first batch."""
        if not self.wh.exists(self.wh.landing_db, FILE_COUNTS_TABLE):
            return None
        row = self.wh.table(self.wh.landing_db, FILE_COUNTS_TABLE).select("last_batch_id").first()
        return row[0] if row else -1

    def file_counts(self) -> DataFrame:
        """Records and bad records of every file seen, one row per file."""
        summed = self._summed_up_to()
        log = self.spark.read.schema(f"{FILE_COUNTS_SCHEMA}, batch_id BIGINT").parquet(self.count_log)
        counts = log.where(F.col("batch_id") > (-1 if summed is None else summed)).distinct().drop("batch_id")
        if summed is not None:
            counts = counts.unionByName(self.wh.table(self.wh.landing_db, FILE_COUNTS_TABLE).drop("last_batch_id"))
        return counts.groupBy(*FILE_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("records", "bad_records")])

    def finish(self) -> None:
        """The input is exhausted: every upload seen is complete."""
        self._finishing = True
        self.refresh()

    # state -----------------------------------------------------------------

    def verdicts(self) -> DataFrame:
        """Current verdict of every upload seen: files, records, bad records, loadable."""
        return (
            self.file_counts()
            .groupBy("upload_id")
            .agg(
                F.min("object").alias("object"),
                F.min("uploaded_at").alias("uploaded_at"),
                F.count_distinct("file_name").alias("files"),
                F.sum("records").cast("bigint").alias("records"),
                F.sum("bad_records").cast("bigint").alias("bad_records"),
            )
            .withColumn("loadable", F.col("bad_records") == 0)
        )

    def _source(self, db: str, table: str) -> str | None:
        """What a table was last built from, kept as a table property."""
        if not self.wh.exists(db, table):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.wh.qualified(db, table)} ('{SOURCE_PROPERTY}')").collect()
        found = rows[0]["value"] if rows else ""
        return found if found.startswith("upload ") else None

    def _set_source(self, db: str, table: str, source: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.wh.qualified(db, table)} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{source}')"
        )

    def refresh(self) -> None:
        if not self.wh.exists(self.wh.landing_db, FILE_COUNTS_TABLE):
            return
        verdicts = self.verdicts().persist()
        try:
            complete = F.col("loadable")
            if not self._finishing:
                complete &= F.col("uploaded_at") < verdicts.agg(F.max("uploaded_at")).first()[0]
            newest = F.max_by(F.struct("upload_id", "records"), F.struct("uploaded_at", "upload_id"))
            ready = verdicts.where(complete).groupBy("object").agg(newest.alias("newest")).collect()  # one row per object
        finally:
            verdicts.unpersist()
        found = {row["object"]: row["newest"] for row in ready}
        for obj in LANDING_OBJECTS:
            if obj in found:
                self.load(obj, found[obj]["upload_id"], found[obj]["records"])
        self.rebuild_report()

    def load(self, obj: str, upload_id: int, records: int) -> None:
        """Replace a landing table with a staged upload, unless it already holds it.

        A record that comes after its upload was loaded changes the count, so the upload loads again.
        """
        source = f"upload {upload_id} with {records} records"
        if self._source(self.wh.landing_db, obj) == source:
            return
        staged = (
            self.spark.read.schema(STAGING_SCHEMA).parquet(self.staging)
            .where(F.col("upload_id") == upload_id)
            .dropDuplicates(["file_name", "record_no"])
        )
        self.wh.put_landing(obj, typed_rows(staged, obj))
        self._set_source(self.wh.landing_db, obj, source)

    def rebuild_report(self) -> None:
        """Rebuild the report if its sources changed, also when an earlier run stopped between the two."""
        sources = [self._source(self.wh.landing_db, obj) for obj in LANDING_OBJECTS]
        built_from = "; ".join(map(str, sources))
        if all(sources) and self._source(self.wh.report_db, REPORT) != built_from:
            jobs.build_report(self.wh, REPORT, self.year)
            self._set_source(self.wh.report_db, REPORT, built_from)
