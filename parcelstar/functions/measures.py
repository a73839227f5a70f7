"""Delivery measures and numeric helpers shared by the star schema and its reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.dates import elapsed_seconds
from parcelstar.schemas import HOURS_TYPE, MONEY_TYPE

# Maps each measure to its start and end timestamp columns.
DAY_MEASURES = {
    "delivery_time_days": ("approved_at", "delivered_at"),
    "estimated_delivery_time_days": ("approved_at", "estimated_at"),
    "delivery_time_difference_days": ("estimated_at", "delivered_at"),
}
HOUR_MEASURES = {
    "time_to_approve_hours": ("purchased_at", "approved_at"),
    "seller_processing_hours": ("approved_at", "carrier_at"),
    "carrier_shipping_hours": ("carrier_at", "delivered_at"),
}
TIME_MEASURES = (*DAY_MEASURES, *HOUR_MEASURES)

# Bucket width for exact quantiles of hour measures: at most 2,400 distinct values per bucket.
HOURS_BLOCK = 24


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in calendar days, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def round_hours(hours: Column) -> Column:
    """Round to two decimals like NumPy: scale in floating point, then round half to even.

    Spark's built-in rounding uses the number's decimal representation and differs on some ties.
    """
    return (F.rint(hours * 100).cast("long") * F.lit(Decimal("0.01"))).cast(HOURS_TYPE)


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed elapsed hours, rounded to two decimals."""
    return round_hours(elapsed_seconds(start, end).cast("double") / 3600.0)


def late_flag(days_past_estimate: Column) -> Column:
    """Return true if delivered after the estimated date, otherwise false (never null)."""
    return F.coalesce(days_past_estimate > 0, F.lit(False))


def null_if_negative(measure: Column) -> Column:
    """Replace negative durations with null. Zero is preserved."""
    return F.when(measure >= 0, measure)


def to_cents(amount: Column) -> Column:
    """Cast an exact amount to the money type, rounding half away from zero; null on overflow."""
    return amount.try_cast(MONEY_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_mean(value: Column | str) -> Column:
    """Compute the mean as a double from an exact sum. ``avg`` loses precision on decimals."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def share_of(flag: Column | str) -> Column:
    """Return the fraction of a group's rows for which ``flag`` is true."""
    return F.try_divide(F.count_if(flag), F.count("*"))


def within_tolerance(left: Column, right: Column, tolerance: Decimal) -> Column:
    """Check whether two amounts differ by at most ``tolerance``, treating null as 0."""
    return F.abs(F.zeroifnull(left) - F.zeroifnull(right)) <= F.lit(tolerance)
