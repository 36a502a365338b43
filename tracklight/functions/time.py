"""Timestamp arithmetic. Periods and dates are in UTC and aligned to the Unix epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    get,
    lit,
    pmod,
    replace,
    rpad,
    split,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from tracklight.functions.columns import as_column, floor_div

MICROS = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

# 9999-12-31 23:59:59 UTC.
_MAX_EPOCH_SECONDS = 253402300799

_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d:\d\d)"


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains ``timestamp``."""
    return floor_div(unix_micros(timestamp), period_seconds * MICROS)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_seconds * MICROS)))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def not_older_than(
    timestamp: Column | str, seconds: int, as_of_micros: int | None
) -> Column:
    """Check whether ``timestamp`` is at most ``seconds`` before epoch time ``as_of_micros``; false if that is None."""
    if as_of_micros is None:
        return lit(False)
    return as_column(timestamp) >= timestamp_micros(
        lit(as_of_micros - seconds * MICROS)
    )


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1970 to 9999 (e.g. a value in milliseconds)."""
    seconds = as_column(seconds)
    return timestamp_seconds(when(seconds.between(0, _MAX_EPOCH_SECONDS), seconds))


def to_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with no offset and six fractional digits unless they are all zero."""
    utc_ntz = timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return replace(
        replace(_pad_microseconds(utc_ntz.cast("string")), lit(" "), lit("T")),
        lit(".000000"),
    )


def _pad_microseconds(text: Column) -> Column:
    """Pad the fractional seconds of a timestamp string to six digits, since Spark trims trailing zeros."""
    parts = split(text, r"\.")
    return concat(parts[0], lit("."), rpad(coalesce(get(parts, 1), lit("")), 6, "0"))


def from_iso(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Any other text returns null."""
    text = as_column(text)
    with_offset = when(text.rlike(_ISO_TIME + r"\z"), concat(text, lit("Z"))).when(
        text.rlike(_ISO_TIME + _ISO_OFFSET + r"\z"), text
    )
    return with_offset.try_cast("timestamp")
