"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, lit, trunc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``. Comparing a raw timestamp column to it allows file skipping."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    utc_ts = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(utc_ts.isoformat()).cast("timestamp_ntz")


def start_of_next_day(day: date) -> Column:
    """Return the following midnight, the exclusive upper bound of ``day``."""
    return start_of_day(day + timedelta(days=1))


def date_array(days: Sequence[date]) -> Column:
    return array(*[lit(day.isoformat()) for day in days]).cast("array<date>")


def count_whole_intervals(duration: Column, unit: str) -> Column:
    """Count the complete ``unit`` intervals, such as ``31 DAYS``, in ``duration``."""
    return call_function("div", duration, expr(f"INTERVAL {unit}"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count elapsed 24-hour periods, rounding down: 18:00 to 06:00 the next day is 0, and the reverse is -1."""
    truncated_days = count_whole_intervals(end - start, "1 DAY")
    return truncated_days - (
        end - start < truncated_days * expr("INTERVAL 1 DAY")
    ).cast("int")


def time_bucket(timestamp: Column, unit: str) -> Column:
    """Return the index of the ``unit``-wide bucket containing a timestamp. Indices increase with time."""
    return count_whole_intervals(timestamp - start_of_day(date.min), unit)


def to_micros(timestamp: Column) -> Column:
    return time_bucket(timestamp, "1 MICROSECOND")


def from_micros(micros: Column) -> Column:
    return start_of_day(date.min) + micros * expr("INTERVAL 1 MICROSECOND")


def truncate_to_month(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def descending_time_key(timestamp: Column) -> Column:
    """Return a key that orders timestamps newest first when sorted ascending."""
    return start_of_day(date.min) - timestamp
