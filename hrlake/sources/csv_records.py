"""Cut large CSV files into records in many tasks, although quoted values may hold line breaks.

Spark splits the files at line feeds. Whether a line begins inside quotes depends
on how many quotes come before it in the whole file. Each slice counts its own;
running sums over the slices, one row each, tell in which state a slice begins.
Lines that are whole records need nothing else. Only the lines of records that span
several are gathered, also across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.functions.csv_record import field_value, is_bad_integer, raw_fields, record_body
from hrlake.runtime import fresh_folder


def csv_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every record of the files, without its final line feed: `file` and `record`.

    A blank line is an empty record. A quote may only stand around a value or,
    doubled, inside a quoted one.
    """
    text = spark.read.option("lineSep", "\n").text([paths] if isinstance(paths, str) else list(paths))
    odd = F.length(F.regexp_replace("value", '[^"]+', "")) % 2
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("slice"), F.monotonically_increasing_id().alias("line"), "value", odd.alias("odd"))
    order = Window.partitionBy("file", "slice").orderBy("line")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # Where the present record began, if the slice begins outside quotes (start0) or inside (start1).
    lines = lines.withColumn("turned", (F.sum("odd").over(so_far) - F.col("odd")) % 2)
    lines = lines.withColumns({f"start{k}": F.max(F.when(F.col("turned") == k, F.col("line"))).over(so_far) for k in (0, 1)})
    path = fresh_folder(spark, "csv-lines")
    lines.write.parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)

    before = Window.partitionBy("file").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = lines.groupBy("file", "slice").agg(F.sum("odd").alias("quotes"), F.max("start0").alias("start0"), F.max("start1").alias("start1"))
    slices = slices.withColumn("open", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    slices = slices.withColumn("carried", F.last(F.when(F.col("open") == 0, F.col("start0")).otherwise(F.col("start1")), ignorenulls=True).over(before))
    placed = lines.join(slices.select("file", "slice", "open", "carried"), ["file", "slice"])
    whole = (F.col("turned") == F.col("open")) & (F.col("odd") == 0)
    start = F.coalesce(F.when(F.col("open") == 0, F.col("start0")).otherwise(F.col("start1")), "carried")
    long = placed.where(~whole).groupBy("file", start.alias("start")).agg(F.array_sort(F.collect_list(F.struct("slice", "line", "value"))).alias("lines"))
    return placed.where(whole).select("file", F.col("value").alias("record")).union(long.select("file", F.array_join("lines.value", "\n")))


def typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The records as rows of `schema`, bound by position; any record that doesn't fit fails the job.

    An integer field is empty or a 64-bit integer. Even a plan that only counts
    the rows checks every record.
    """
    parsed = records.withColumn("raw", raw_fields(record_body(F.concat("record", F.lit("\n"))))).withColumn("values", F.transform("raw", field_value))
    whole_numbers = [i for i, f in enumerate(schema) if isinstance(f.dataType, T.LongType)]
    bad = F.greatest(F.lit(False), F.lit(False), *[is_bad_integer(F.get("values", F.lit(i))) for i in whole_numbers])
    problem = F.when(F.size("raw") != len(schema), F.concat(F.lit(f"expected {len(schema)} fields, found "), F.size("raw").cast("string"))).when(bad, "a value is not an integer")
    row = F.struct(*[F.get("values", F.lit(i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])
    message = F.concat(F.lit("malformed CSV record in "), "file", F.lit(": "), problem, F.lit(": "), F.substring("record", 1, 200))
    # The rows come out of the check itself, so no plan can leave it out.
    checked = F.when(problem.isNotNull(), F.raise_error(message).cast(T.ArrayType(row_type(schema)))).otherwise(F.array(row))
    return parsed.select(F.inline(checked))


def row_type(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema])
