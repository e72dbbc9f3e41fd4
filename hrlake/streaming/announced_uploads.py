"""Load streamed uploads as soon as all their announced files have arrived.

The sender lists every file of an upload with its number of records before the
first record arrives. An upload is complete when all its files, announced or
received, are announced and hold exactly that many records. So nothing waits
for a later upload, and an incomplete one is never loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.operators.reports import DEFAULT_YEAR
from hrlake.plans.warehouse import Warehouse
from hrlake.streaming.upload_stream import FILE_COUNTS_SCHEMA, FILE_COUNTS_TABLE, UploadStream


class AnnouncedUploadStream(UploadStream):
    """The upload stream with the sender's list of files deciding what is complete.

    `announced` has the columns upload_id, object, file_name and records; a
    file listed twice counts once. Staging, counting and restarts are those of
    `UploadStream`.
    """

    def __init__(self, wh: Warehouse, state_root: str, announced: DataFrame, year: int = DEFAULT_YEAR):
        super().__init__(wh, state_root, year)
        self.announced = announced.dropDuplicates(["file_name"]).select(
            "upload_id", "object", "file_name", F.col("records").alias("announced")
        )

    def status(self) -> DataFrame:
        """Per upload announced or seen: records announced and received, status, and whether its table holds it."""
        received = self._received()
        files = self.announced.join(received, ["upload_id", "object", "file_name"], "full")
        arrived = F.col("announced").isNotNull() & (F.coalesce("records", F.lit(0)) == F.col("announced"))
        uploads = files.groupBy("upload_id").agg(
            F.min("object").alias("object"),
            F.max("uploaded_at").alias("uploaded_at"),
            F.coalesce(F.sum("announced"), F.lit(0)).alias("announced_records"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("received_records"),
            F.when(~F.min(arrived), "incomplete").when(F.sum("bad_records") > 0, "invalid").otherwise("valid").alias("status"),
        )
        latest = (
            uploads.where("status = 'valid'")
            .groupBy("object")
            .agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("latest"))
        )
        current = F.coalesce(F.col("upload_id") == F.col("latest"), F.lit(False)).alias("current")
        return uploads.join(latest, "object", "left").select(
            "upload_id", "object", "announced_records", "received_records", "status", current
        )

    def _received(self) -> DataFrame:
        if self.wh.exists(self.wh.landing_db, FILE_COUNTS_TABLE):
            return self.file_counts()
        return self.spark.createDataFrame([], FILE_COUNTS_SCHEMA)

    def refresh(self) -> None:
        """Load each object's latest valid upload if its table doesn't hold it yet. One row per object decides."""
        if not self.wh.exists(self.wh.landing_db, FILE_COUNTS_TABLE):
            return
        for upload in self.status().where("current").collect():
            self.load(upload["object"], upload["upload_id"], upload["received_records"])
        self.rebuild_report()
