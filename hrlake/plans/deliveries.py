"""Jobs over whole deliveries: load them in turn, expire old versions, and compare two ways of parsing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.operators import uploads
from hrlake.operators.history import delivered_uploads
from hrlake.plans.warehouse import Warehouse
from hrlake.runtime import fresh_folder
from hrlake.schemas import LANDING_FIELDS, LANDING_OBJECTS, landing_schema, required_check
from hrlake.sources.csv_files import read_flagged_csv
from hrlake.sources.upload_files import write_whole_files


def load_and_expire(wh: Warehouse, records: DataFrame, keep: int = 1) -> DataFrame:
    """Load every loadable upload in delivery order, then delete all but the `keep` newest versions of each table.

    One row per version: object, upload_id, row_count when loaded, and whether
    it can still be read. The version a table reads is always kept.
    """
    made = []
    for upload in delivered_uploads(records).orderBy("turn").collect():  # one row per upload
        obj = upload["object"]
        checked = uploads.checked_records(records.where(F.col("upload_id") == upload["upload_id"]))
        rows = required_check(uploads.typed_rows(checked, obj, fail_on_problem=True), LANDING_FIELDS[obj], obj)
        path = wh.replace_rows(wh.landing_db, obj, rows)
        made.append((obj, upload["upload_id"], wh.row_count(wh.landing_db, obj), path))
    expired = {path for obj in {m[0] for m in made} for path in wh.expire_versions(wh.landing_db, obj, keep)}
    return wh.spark.createDataFrame(
        [(obj, upload_id, rows, path not in expired) for obj, upload_id, rows, path in made],
        "object string, upload_id bigint, row_count bigint, kept boolean",
    )


def parse_agreement(records: DataFrame) -> DataFrame:
    """Compare each loadable upload's rows read from whole CSV files with its rows parsed record by record.

    Equal rows pair one to one. If any file of an upload doesn't read as typed
    rows, the upload has no file rows.
    """
    spark = records.sparkSession
    loadable = delivered_uploads(records).select("upload_id")
    return reduce(DataFrame.unionByName, [_agreement(spark, records, loadable, obj) for obj in LANDING_OBJECTS])


def _agreement(spark, records: DataFrame, loadable: DataFrame, obj: str) -> DataFrame:
    own = records.where(F.col("object") == obj).join(loadable, "upload_id", "left_semi")
    root = write_whole_files(own, fresh_folder(spark, "whole-files"))
    cols = landing_schema(obj).names
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    by_record = uploads.rows_by_upload(own, obj).select("upload_id", *cols, zero.alias("f"), one.alias("r"), F.lit(False).alias("misfit"))
    sides = by_record
    if not own.isEmpty():
        files = read_flagged_csv(spark, root, landing_schema(obj))
        misfit = F.col("misfit") | F.col(cols[0]).isNull()
        sides = sides.union(files.select(F.col("upload_id").cast("bigint"), *cols, one, zero, misfit))
    rows = sides.groupBy("upload_id", *cols).agg(F.sum("f").alias("f"), F.sum("r").alias("r"), F.max("misfit").alias("misfit"))
    pairs = rows.groupBy("upload_id").agg(
        F.max("misfit").alias("misfit"),
        F.sum("f").alias("files"),
        F.sum("r").alias("record_rows"),
        F.sum(F.least("f", "r")).alias("paired"),
    )
    file_rows = F.when(F.col("misfit"), zero).otherwise(F.col("files"))
    paired = F.when(F.col("misfit"), zero).otherwise(F.col("paired"))
    return pairs.select(
        "upload_id",
        F.lit(obj).alias("object"),
        file_rows.alias("file_rows"),
        "record_rows",
        (file_rows - paired).alias("only_in_files"),
        (F.col("record_rows") - paired).alias("only_in_records"),
    )
