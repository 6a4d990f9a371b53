"""Timestamp and UTC date helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    instr,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from furrowlake.functions.columns import column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_AND_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: str | Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other format.

    A plain cast would also accept a bare year or time of day, and would assume the session time zone.
    """
    text = column(text)
    return (
        when(text.rlike(rf"^{_DATE_AND_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_DATE_AND_TIME}{_ZONE}\z"), text)
        .try_cast("timestamp")
    )


def format_instant(timestamp: str | Column) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-ddTHH:mm:ss``, adding six fractional digits if they are non-zero."""
    utc_ts = expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(timestamp)
    text = replace(utc_ts.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, instr(text, ".") + 6, "0")).otherwise(
        text
    )


def shift_instant(
    timestamp: str | Column, interval: timedelta, num_intervals: int | Column = 1
) -> Column:
    """Add ``num_intervals * interval`` of elapsed time to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(to_micros(interval)).cast("bigint") * num_intervals
    )


def floor_instant(timestamp: str | Column, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(interval)))


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (unix_micros(floor_instant(timestamp, DAY)) / to_micros(DAY)).cast("int")
    )


def utc_midnight(date: str | Column) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return shift_instant(timestamp_micros(lit(0)), DAY, unix_date(date))


def utc_period(timestamp: str | Column, grain: str) -> Column:
    """Return the start date of the timestamp's UTC ``day``, ``week`` (starting Monday) or ``month``."""
    return utc_date(timestamp) if grain == "day" else trunc(utc_date(timestamp), grain)


def instant_sql(text: str) -> str:
    """Build DuckDB SQL that parses a timestamp in a UTC session.

    This is the reference implementation for checking ``parse_instant``, so the two share no regex.
    """
    format_check = rf"regexp_full_match({text}, '\d{{4}}(-\d\d){{2}}[T ]\d\d(:\d\d){{2}}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')"
    return f"CASE WHEN {format_check} AND substr({text}, 12, 2) < '24' THEN try_cast({text} AS TIMESTAMPTZ) END"
