"""Read the landing tables from a folder of Parquet files.

A folder holds one `<table>.parquet` per landing table (and `upload_records`),
as a warehouse export or test extract would. Columns are projected onto the
declared schema so Parquet scans read only what a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.schemas import landing_schema

UPLOAD_RECORD_COLUMNS = ["upload_id", "object", "uploaded_at", "file_name", "record_no", "record"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table (departments, jobs or hired_employees) with declared types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = landing_schema(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw upload records: one row per CSV record of every delivered file."""
    return spark.read.parquet(table_path(folder, "upload_records")).select(*UPLOAD_RECORD_COLUMNS)


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """The sender's list of files: one row per announced file with its number of records."""
    return spark.read.parquet(table_path(folder, "upload_files")).select("upload_id", "object", "file_name", "records")
