"""CSV scans and exports.

* `read_typed_csv`: headerless UTF-8 CSV bound by position to a declared
  schema. Quoted fields may hold commas, doubled quotes and line breaks; a
  byte-order mark and CR LF line ends are accepted. Any record that does not
  fit (wrong field count, bad integer, blank) fails the read.
* `read_flagged_csv`: the same columns through Spark's own CSV reader, where
  misfit records are flagged. Spark's default CSV escape is a backslash, which
  would corrupt `""`, so the escape is the quote; `nullValue` is set to a
  character that never occurs, so a quoted empty field stays an empty string.
* `write_header_csv`: header CSV files with values written exactly (built
  with expressions: Spark's CSV writer neither quotes padded values without
  trimming them nor keeps line breaks intact with quoting turned off).
* `read_inferred_csv`: header CSV files with types inferred from values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.sources.csv_records import csv_records, typed_records

# No field equals this text, so only unquoted empty fields are NULL.
NO_NULL_TOKEN = "\u0001no value is written like this\u0001"

TYPED_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    # Every field is parsed whatever a plan reads, so even a count fails on a misfit record.
    "columnPruning": "false",
    "nullValue": NO_NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Only the first line a task writes is a header, so a task must not start a second file.
ONE_FILE_PER_TASK = {"lineSep": "\n", "maxRecordsPerFile": 0}

# A field is quoted when it holds a comma, a quote, a line break, or white
# space at either end; the empty string is always quoted ("").
_NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'


def read_typed_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Headerless CSV bound by position to `schema`, failing on any misfit record, blank ones included.

    Large files are read by many tasks. The files are cut into records at once;
    records are checked when the result is used.
    """
    return typed_records(csv_records(spark, paths), schema)


def read_flagged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The same scan, but a record that does not fit stays, with `misfit` true, instead of failing the read.

    Partition columns of the folder names come along.
    """
    flagged = T.StructType([*schema.fields, T.StructField("_misfit", T.StringType())])
    options = TYPED_READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_misfit"}
    return spark.read.schema(flagged).options(**options).csv(path).withColumn("misfit", F.col("_misfit").isNotNull()).drop("_misfit")


def csv_field(col: str, data_type: T.DataType) -> Column:
    """One CSV field: NULL is an unquoted empty field, text is quoted when it
    needs to be, with doubled quotes."""
    v = F.col(col).cast("string")
    if not isinstance(data_type, T.StringType):
        return F.coalesce(v, F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(v.rlike(_NEEDS_QUOTES) | (v == ""), quoted).otherwise(v)


def _header_field(name: str) -> str:
    if name == "" or any(ch in name for ch in ',"\r\n') or name != name.strip():
        return '"' + name.replace('"', '""') + '"'
    return name


def write_header_csv(df: DataFrame, path: str) -> str:
    """Write `df` as UTF-8 CSV files, each starting with one header line.

    LF line ends, no index column, NULL as an unquoted empty field, the empty
    string as "", and values kept exactly: fields with commas, quotes, line
    breaks or leading or trailing white space are quoted. Lines are built
    with built-in expressions and written as text; the first row of every
    task (the one whose generated id is the first of its partition) carries
    the header, so each part file has exactly one header line. No shuffle.
    """
    header = ",".join(_header_field(f.name) for f in df.schema.fields)
    line = F.concat_ws(",", *[csv_field(f.name, f.dataType) for f in df.schema.fields])
    first_of_task = F.monotonically_increasing_id() == F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    value = F.when(first_of_task, F.concat(F.lit(header + "\n"), line)).otherwise(line)
    df.select(value.alias("value")).write.mode("errorifexists").options(**ONE_FILE_PER_TASK).text(path)
    return path


def read_header_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files written by `write_header_csv` with a declared schema."""
    opts = dict(TYPED_READ_OPTIONS, header="true")
    return spark.read.schema(schema).options(**opts).csv(path)


def read_inferred_csv(
    spark: SparkSession,
    inputs: str | Mapping[str, str],
    input_key: str | None = None,
    single_input: bool = True,
) -> DataFrame:
    """Header CSV with column types inferred from the values.

    `inputs` is one path, or a mapping of names to paths from which
    `input_key` picks one. Asking for a key of something that is not a mapping,
    or passing several inputs without a key, is an error. Inference reads the
    data once more; ISO-8601 text becomes a timestamp and 'NA' stays text.
    """
    if single_input and not isinstance(inputs, Mapping):
        if input_key is not None:
            raise TypeError("input_key needs a mapping of inputs")
        path = inputs
    else:
        if not isinstance(inputs, Mapping):
            raise TypeError("several inputs must be given as a mapping of names to paths")
        if input_key is None:
            raise ValueError("input_key is required to pick one of several inputs")
        path = inputs[input_key]
    opts = {
        "header": "true",
        "inferSchema": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "nullValue": NO_NULL_TOKEN,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return spark.read.options(**opts).csv(path)
