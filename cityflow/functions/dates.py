"""UTC calendar arithmetic and strict parsing of date and timestamp strings."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

# Regex fragments for ISO 8601 strings.
_MONTH_PATTERN = r"(?!0000)\d{4}-\d\d"
_DATE_PATTERN = rf"{_MONTH_PATTERN}-\d\d"
_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_TIME_PATTERN = rf"{_MINUTE_PATTERN}(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp, regardless of DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def slot_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    epoch_us = unix_micros(timestamp)
    interval_us = lit(micros(interval))
    return call_function("div", epoch_us - pmod(epoch_us, interval_us), interval_us)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hour_number(timestamp: Column | str) -> Column:
    """Return whole hours since the epoch, so consecutive hours have consecutive indices."""
    return slot_number(timestamp, timedelta(hours=1))


def hour_start(hour_index: Column) -> Column:
    """Convert an ``hour_number`` to the timestamp at the start of that hour."""
    return timestamp_seconds(hour_index * SECONDS_PER_HOUR)


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(date) * 12 + month(date)


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string as a date, or return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse a ``YYYY-MM`` string as the first day of that month, or return null if invalid."""
    return when(text.rlike(rf"\A{_MONTH_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp (UTC unless it has an offset), or return null if invalid."""
    since_epoch = text.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    as_utc = timestamp_seconds(since_epoch.cast("decimal(18, 6)"))
    # Spark only parses an offset if the time includes seconds.
    with_seconds = regexp_replace(
        text, rf"({_MINUTE_PATTERN})(?={_OFFSET_PATTERN})", "$1:00"
    )
    return when(text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"), as_utc).when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}(?:{_OFFSET_PATTERN})\z"),
        with_seconds.try_cast("timestamp"),
    )
