"""Date keys, calendar attributes and ``timestamp_ntz`` arithmetic."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp a run's rows."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values.

    ``timestamp_diff`` uses the session time zone and is off by an hour across a DST transition.
    """
    return (end - start).cast("decimal(18,6)")


def date_key(day: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_of_key(key: Column) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the date parts, English day and month names, and weekend flags for a date.

    Weekdays (Monday is 1) and weeks follow ISO 8601, while ``year`` is the calendar year.
    """
    day_of_week = F.weekday(day) + 1
    return {
        "day_of_week": day_of_week,
        "day_name": F.date_format(day, "EEEE"),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "week_of_year": F.weekofyear(day),
        "month_name": F.date_format(day, "MMMM"),
        "month_number": F.month(day),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": day_of_week >= 6,
        "is_weekday": day_of_week < 6,
    }
