"""Timestamp and calendar period helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from newsflow.functions.basic import floor_div

# ISO 8601 with seconds, up to six fractional digits, and Z or an offset of at most 18 hours.
PUBLISHED_AT_FORMAT = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def end_of_day(day: date) -> datetime:
    """Return the last timestamp of a UTC day."""
    return datetime.combine(day, time.max, UTC)


def parse_published_at(published_at: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null for an unsupported format or invalid date."""
    return when(
        published_at.rlike(PUBLISHED_AT_FORMAT), published_at.try_cast("timestamp")
    )


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period that contains a timestamp, counted from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def published_instant() -> Column:
    """Parse the ``published_at`` column as a timestamp."""
    return parse_published_at(col("published_at"))


def published_day() -> Column:
    """Return the UTC date of the ``published_at`` column."""
    return utc_day(published_instant())


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def month_start(day: Column) -> Column:
    return trunc(day, "month")
