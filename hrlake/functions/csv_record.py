"""Split one CSV record into fields with built-in expressions.

A record is the text of one CSV row, including its line end (LF or CR LF);
the first record of a file may start with a UTF-8 byte-order mark. Fields are
separated by commas outside double quotes; a quoted field has its quotes
removed and doubled quotes undone. An unquoted empty field is NULL, a quoted
empty field is the empty string. Everything runs in the JVM, so validating
every record of an upload is one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field after its leading comma: anything up to the next comma outside quotes.
# A quote that is never closed is an ordinary character. The repeats give
# nothing back (`++`, `*+`), so fields of any length need no stack.
_FIELD = r',((?:[^,"]++|"[^"]*+"|")*+)'
_QUOTED = r'\A"(?:[^"]|"")*+"\z'
_INTEGER = r"\A[+-]?[0-9]+\z"


def record_body(record: Column) -> Column:
    """The record without its final line end and without a leading byte-order mark."""
    no_end = F.regexp_replace(record, r"(\r\n|\n)\z", "")
    return F.regexp_replace(no_end, "^\ufeff", "")


def raw_fields(body: Column) -> Column:
    """Array of the record's fields as written (quotes still on).

    A comma is put in front so every field match starts with a comma and no
    match is empty; this keeps leading empty fields.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_FIELD), 1)


def field_value(raw: Column) -> Column:
    """Value of one raw field: unquoted text, '' for "", NULL for an unquoted empty field."""
    unquoted = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.rlike(_QUOTED), unquoted).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def is_bad_integer(value: Column) -> Column:
    """True when a non-NULL value is not a signed decimal 64-bit integer."""
    return value.isNotNull() & ~(value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull())
