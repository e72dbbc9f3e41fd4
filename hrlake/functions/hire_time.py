"""Hire-time parsing.

Hire times arrive as text `YYYY-MM-DDTHH:MM:SSZ` in UTC. They are read as
zone-less wall-clock values (TIMESTAMP_NTZ), so the session time zone can
never move a hire into another hour, quarter or year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Datetime pattern of hire times; single-letter fields also accept unpadded values.
HIRE_TIME_PATTERN = "yyyy-M-d'T'H:m:s'Z'"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hire_time(text: Column | str) -> Column:
    """Parse hire-time text; NULL stays NULL and malformed text fails the job.

    With ANSI mode on, the parser itself raises; the explicit check keeps the
    error when ANSI mode is off.
    """
    text = _as_col(text)
    parsed = F.to_timestamp_ntz(text, F.lit(HIRE_TIME_PATTERN))
    # coalesce evaluates the parse once; the error branch runs only for NULLs.
    return F.coalesce(
        parsed,
        F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("malformed hire datetime: "), text))).cast(
            "timestamp_ntz"
        ),
    )


def is_valid_hire_time(text: Column | str) -> Column:
    """True when non-NULL text is a real hire time in the hire-time pattern
    (2021-02-30 or hour 24 are not); never raises. One parse per row.

    Validity does not depend on the session zone: a local time in a
    daylight-saving gap is shifted by the parser, not rejected.
    """
    return F.try_to_timestamp(_as_col(text), F.lit(HIRE_TIME_PATTERN)).isNotNull()


def try_hire_time(text: Column | str) -> Column:
    """Parse hire-time text, giving NULL for NULL, malformed or impossible
    values. Never raises."""
    text = _as_col(text)
    return F.when(is_valid_hire_time(text), F.to_timestamp_ntz(text, F.lit(HIRE_TIME_PATTERN)))


def hire_year(ts: Column | str) -> Column:
    return F.year(_as_col(ts)).cast("bigint")


def hire_quarter(ts: Column | str) -> Column:
    return F.quarter(_as_col(ts)).cast("bigint")


def hire_month(ts: Column | str) -> Column:
    return F.month(_as_col(ts)).cast("bigint")
