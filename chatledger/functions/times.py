"""Timestamp parsing and UTC calendar helpers, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

# A plain cast would also accept "2024", UTC offsets and surrounding whitespace.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z"


def as_utc(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC; return a timezone-aware one unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def instant(text: Column) -> Column:
    """Parse a UTC timestamp string, truncated to microseconds; null if malformed."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a timestamp string into whole epoch seconds; null if malformed."""
    return unix_seconds(instant(text))


def event_time(text: Column) -> Column:
    """Parse a timestamp string, truncated to whole seconds."""
    return timestamp_seconds(parse_epoch_seconds(text))


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period containing `timestamp`."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the UTC week of `timestamp`."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))


def utc_hour_label(timestamp: Column) -> Column:
    """Format the UTC hour as a string that sorts chronologically, such as 2024-03-05T17."""
    hour = pmod(period_index(timestamp, HOUR), lit(24)).cast("string")
    return concat(utc_day(timestamp).cast("string"), lit("T"), lpad(hour, 2, "0"))
