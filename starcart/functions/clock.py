"""Date and epoch-microsecond expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def periods_since_epoch(micros: Column, period_micros: int) -> Column:
    """Return the number of whole periods since the epoch, equivalent to `micros // period_micros`."""
    return F.call_function("div", micros, F.lit(period_micros)) - (
        micros % period_micros < 0
    ).cast("int")


def utc_day(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(
        periods_since_epoch(micros, MICROS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_micros(
        periods_since_epoch(micros, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def parse_day(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd string as a date; return null for other formats and invalid dates."""
    return F.when(text.rlike(r"^(?!0000)\d{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def to_date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        F.year(date).cast("bigint") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )


def monday(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))
