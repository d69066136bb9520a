"""Strict text-to-type conversions for timetable columns.

GTFS feeds deliver every value as text.  Staging must fail loudly on a value
it cannot read, whatever the session's ANSI setting, so each conversion reads
with ``try_cast`` and raises when a present value did not convert.  All of
them are built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    """Return ``parsed``, raising when ``raw`` is present but did not parse."""
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what}: '"), raw, F.lit("'"))),
    ).otherwise(parsed)


def strict_int(raw: Column, what: str = "integer") -> Column:
    """Read text as a 32-bit integer; null stays null, anything else fails."""
    return _strict(raw.try_cast("int"), raw, what)


def decimal_or_null(raw: Column) -> Column:
    """Read plain decimal text as a double; null for anything else.

    A bare cast would also accept ``52.3d``, ``NaN`` and ``Infinity``.
    """
    return F.when(raw.rlike(DECIMAL), raw.try_cast("double"))


def strict_double(raw: Column, what: str = "number") -> Column:
    """Read text as a double; null stays null, anything else fails."""
    return _strict(decimal_or_null(raw), raw, what)


def strict_gtfs_date(raw: Column, what: str = "yyyyMMdd date") -> Column:
    """Read an eight-digit ``yyyyMMdd`` GTFS date; null stays null."""
    parsed = F.when(raw.rlike("^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))
    return _strict(parsed, raw, what)


def is_blank(raw: Column) -> Column:
    """True when the text is null or the empty string (no trimming)."""
    return raw.isNull() | (raw == F.lit(""))


def _clock_seconds(raw: Column) -> Column:
    """3600h + 60m + s for text of exactly three colon-separated integers, else null.

    Written with ``substring_index`` rather than ``split`` so no array is
    built per row, and so the parsed value is one shared subexpression.
    """
    colons = F.length(raw) - F.length(F.replace(raw, F.lit(":"), F.lit("")))
    h = F.substring_index(raw, ":", 1).try_cast("int").cast("bigint")  # 3600h may pass 32 bits
    m = F.substring_index(F.substring_index(raw, ":", 2), ":", -1).try_cast("int")
    s = F.substring_index(raw, ":", -1).try_cast("int")
    return F.when(colons == 2, h * 3600 + m * 60 + s)


def service_seconds(raw: Column, what: str = "departure_time") -> Column:
    """Seconds since the start of the service day for ``H:M:S`` text.

    Hours may pass 24 and are never wrapped, so ``24:40:00`` is 88,800 and
    a night trip stays on the service day it belongs to.  A value that is not
    exactly three colon-separated integers fails the job; null stays null.
    """
    return _strict(_clock_seconds(raw).try_cast("int"), raw, what)


def service_seconds_or_null(raw: Column) -> Column:
    """Like :func:`service_seconds` but a bigint, and null for unreadable text (for checks)."""
    return _clock_seconds(raw)
