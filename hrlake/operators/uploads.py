"""Upload records: validation, verdicts, file manifests and change analysis.

`upload_records` holds every CSV record of every delivered file: one upload
is a full replacement of one landing table and may span several files. A row
captured twice (same file_name and record_no) is one record, so every
analysis first keeps one row per (file_name, record_no); that de-duplication
is a grouped aggregation that collapses copies map-side.

A record is valid for its object when it has exactly the object's number of
fields, a non-empty id, and every integer field empty or a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.csv_record import field_value, is_bad_integer, raw_fields, record_body
from hrlake.functions.hire_time import hire_time
from hrlake.schemas import LANDING_FIELDS

# Column positions of the integer fields of each object.
INTEGER_POSITIONS = {
    obj: [i for i, f in enumerate(fields) if f["type"] == "INTEGER"] for obj, fields in LANDING_FIELDS.items()
}
WIDTHS = {obj: len(fields) for obj, fields in LANDING_FIELDS.items()}
EPOCH_NTZ = "1970-01-01 00:00:00"


def unique_records(records: DataFrame) -> DataFrame:
    """One row per (file_name, record_no); rows captured twice are identical copies."""
    return records.dropDuplicates(["file_name", "record_no"])


def _by_object(mapping: dict, default=None) -> Column:
    expr = None
    for obj, value in mapping.items():
        expr = (F if expr is None else expr).when(F.col("object") == obj, value)
    return expr.otherwise(default) if default is not None else expr


def with_fields(records: DataFrame) -> DataFrame:
    """Add `_raw` (fields as written) and `_vals` (parsed values) to upload records."""
    return records.withColumn("_raw", raw_fields(record_body(F.col("record")))).withColumn(
        "_vals", F.transform("_raw", field_value)
    )


def record_problem() -> Column:
    """First problem of a record (needs `_raw`, `_vals`, `object`), NULL when valid."""
    width = _by_object({obj: F.lit(w) for obj, w in WIDTHS.items()})
    bad_int = _by_object(
        {
            obj: F.greatest(*[is_bad_integer(F.col("_vals")[i]) for i in positions], F.lit(False))
            for obj, positions in INTEGER_POSITIONS.items()
        },
        default=F.lit(False),
    )
    return (
        F.when(width.isNull() | (F.size("_raw") != width), F.lit("field_count"))
        .when(F.col("_raw")[0] == "", F.lit("null_id"))
        .when(bad_int, F.lit("bad_integer"))
    )


def checked_records(records: DataFrame) -> DataFrame:
    """Unique upload records with their parsed fields and first problem."""
    return with_fields(unique_records(records)).withColumn("problem", record_problem())


def upload_validation(records: DataFrame) -> DataFrame:
    """Every record that cannot load into its object's declared schema, with the first reason.

    The problem rows come out of `inline` over an array that is empty for
    valid records, so the parse runs once per record. (A filter on the
    parsed columns would be pushed below the parse and repeat it.) Copies are
    removed among the problem rows alone, so no record text is shuffled.
    """
    checked = with_fields(records).withColumn("problem", record_problem())
    found = F.filter(
        F.array(F.struct("upload_id", "object", "file_name", "record_no", "problem")),
        lambda r: r["problem"].isNotNull(),
    )
    return unique_records(checked.select(F.inline(found)))


def upload_verdicts(records: DataFrame) -> DataFrame:
    """Per upload: files, records, bad records, and whether a typed load would succeed.

    Records are parsed where they lie; only their keys and problems are shuffled.
    """
    checked = with_fields(records).select(
        "upload_id", "object", "uploaded_at", "file_name", "record_no", record_problem().alias("problem")
    )
    return (
        unique_records(checked)
        .groupBy("upload_id")
        .agg(
            F.min("object").alias("object"),
            F.min("uploaded_at").alias("uploaded_at"),
            F.count_distinct("file_name").alias("files"),
            F.count(F.lit(1)).alias("records"),
            F.count("problem").alias("bad_records"),
        )
        .withColumn("loadable", F.col("bad_records") == 0)
    )


def upload_file_manifest(records: DataFrame) -> DataFrame:
    """Per file: upload, object, record count, UTF-8 bytes, leading byte-order mark, CR LF records."""
    return (
        unique_records(records)
        .groupBy("file_name")
        .agg(
            F.min("upload_id").alias("upload_id"),
            F.min("object").alias("object"),
            F.count(F.lit(1)).alias("records"),
            F.sum(F.octet_length("record")).cast("bigint").alias("bytes"),
            F.min_by(F.col("record").startswith("\ufeff"), "record_no").alias("starts_with_bom"),
            F.count(F.when(F.col("record").endswith("\r\n"), 1)).alias("crlf_records"),
        )
    )


def typed_rows(checked: DataFrame, obj: str, fail_on_problem: bool = False) -> DataFrame:
    """Landing rows of `obj` from parsed records (`_vals`, and `problem` when
    `fail_on_problem`), in declared column order and types.

    With `fail_on_problem`, a record with a problem fails the job while its
    row is produced, so a write of these rows is also the validation pass.
    """
    cols = []
    for i, f in enumerate(LANDING_FIELDS[obj]):
        v = F.col("_vals")[i]
        cols.append((v.cast("bigint") if f["type"] == "INTEGER" else v).alias(f["name"]))
    if fail_on_problem:
        message = F.concat(
            F.lit(f"record does not load into {obj}: "),
            F.col("file_name"),
            F.lit(" record "),
            F.col("record_no").cast("string"),
            F.lit(": "),
            F.col("problem"),
        )
        first = LANDING_FIELDS[obj][0]["name"]
        cols[0] = F.when(F.col("problem").isNotNull(), F.raise_error(message)).otherwise(cols[0]).alias(first)
    return checked.select(*cols)


def rows_by_upload(records: DataFrame, obj: str) -> DataFrame:
    """upload_id and the landing columns of every record of `obj`, each once.

    A record with a problem has NULL in all landing columns; its upload isn't loadable.
    """
    checked = checked_records(records.where(F.col("object") == obj))
    values = F.when(F.col("problem").isNull(), F.col("_vals"))
    cols = [
        (values[i].try_cast("bigint") if f["type"] == "INTEGER" else values[i]).alias(f["name"])
        for i, f in enumerate(LANDING_FIELDS[obj])
    ]
    return checked.select("upload_id", *cols)


def parsed_hire_rows(checked: DataFrame, loadable: DataFrame) -> DataFrame:
    """Typed hire rows of the uploads in `loadable` (a frame with upload_id).

    Every record of a loadable upload is valid, so no filter on the parsed
    fields is needed; the parse then runs once per record.
    """
    v = F.col("_vals")
    return (
        checked.where(F.col("object") == "hired_employees")
        .join(loadable, "upload_id")
        .select(
            "upload_id",
            "uploaded_at",
            *[c for c in loadable.columns if c != "upload_id"],
            v[0].cast("bigint").alias("id"),
            v[1].alias("name"),
            v[2].alias("datetime"),
            v[3].cast("bigint").alias("department_id"),
            v[4].cast("bigint").alias("job_id"),
        )
    )


def loadable_hire_uploads(verdicts: DataFrame) -> DataFrame:
    """Loadable hired_employees uploads with the previous loadable upload, by delivery time.

    There is one row per upload, so the unpartitioned window sorts only a
    handful of rows.
    """
    order = Window.orderBy("uploaded_at", "upload_id")
    return (
        verdicts.where((F.col("object") == "hired_employees") & F.col("loadable"))
        .select("upload_id", "uploaded_at")
        .withColumn("previous_upload_id", F.lag("upload_id").over(order))
        .withColumn("previous_uploaded_at", F.lag("uploaded_at").over(order))
        .withColumn("next_upload_id", F.lead("upload_id").over(order))
    )


def upload_changes(records: DataFrame) -> DataFrame:
    """Employee ids added, removed or changed between consecutive loadable hire uploads.

    Each distinct row of upload X is compared twice: as the newer side of X
    and as the older side of the next loadable upload. Grouping by the whole
    row and then by id finds which side each row set has.
    """
    records = records.where(F.col("object") == "hired_employees")
    checked = checked_records(records)
    uploads = loadable_hire_uploads(upload_verdicts(records))
    rows = parsed_hire_rows(checked, uploads.select("upload_id", "next_upload_id"))
    cols = ["id", "name", "datetime", "department_id", "job_id"]
    sides = rows.select(
        *cols,
        F.explode(
            F.array(
                F.struct(F.col("upload_id").alias("cmp"), F.lit(True).alias("new")),
                F.struct(F.col("next_upload_id").alias("cmp"), F.lit(False).alias("new")),
            )
        ).alias("s"),
    ).where(F.col("s.cmp").isNotNull())
    per_row = sides.groupBy(F.col("s.cmp").alias("upload_id"), *cols).agg(
        F.max(F.col("s.new").cast("int")).alias("in_new"), F.max((~F.col("s.new")).cast("int")).alias("in_old")
    )
    per_id = per_row.groupBy("upload_id", "id").agg(
        F.max("in_new").alias("any_new"),
        F.max("in_old").alias("any_old"),
        F.min(F.col("in_new") * F.col("in_old")).alias("all_shared"),
    )
    change = (
        F.when(F.col("any_old") == 0, F.lit("added"))
        .when(F.col("any_new") == 0, F.lit("removed"))
        .when(F.col("all_shared") == 0, F.lit("changed"))
    )
    previous = uploads.select("upload_id", "previous_upload_id").where(F.col("previous_upload_id").isNotNull())
    return (
        per_id.select("upload_id", "id", change.alias("change"))
        .where(F.col("change").isNotNull())
        .join(previous, "upload_id")
        .select("upload_id", "previous_upload_id", "id", "change")
    )


def late_upload_records(records: DataFrame) -> DataFrame:
    """Hires whose first loadable upload came after a previous upload although
    they were hired before that previous upload was delivered.

    Times are compared as seconds since the epoch: delivery times are
    instants, hire times UTC wall-clock values, so no session zone enters.
    """
    records = records.where(F.col("object") == "hired_employees")
    checked = checked_records(records)
    uploads = loadable_hire_uploads(upload_verdicts(records))
    rows = parsed_hire_rows(checked, uploads.select("upload_id", "previous_uploaded_at")).select(
        "id", "uploaded_at", "upload_id", "previous_uploaded_at", hire_time("datetime").alias("t")
    )
    # Earliest upload holding the id with a datetime, and its earliest hire time there.
    dated = F.when(F.col("t").isNotNull(), F.struct("uploaded_at", "upload_id", "t", "previous_uploaded_at"))
    first = rows.groupBy("id").agg(F.min(dated).alias("f")).where(F.col("f").isNotNull())
    hire_sec = F.timestamp_diff("SECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), F.col("f.t"))
    prev_sec = F.unix_seconds(F.col("f.previous_uploaded_at"))
    return first.where(F.col("f.previous_uploaded_at").isNotNull() & (hire_sec < prev_sec)).select(
        "id",
        F.col("f.upload_id").alias("upload_id"),
        F.col("f.t").alias("hire_time"),
        F.floor((prev_sec - hire_sec) / 86400).cast("bigint").alias("days_late"),
    )
