"""Exact integer arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RATE_SCALE = 1_000_000


def or_zero(name: str) -> Column:
    """Replace nulls in the named column with 0, the expected value for a sum over no rows."""
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def production_hours(units: Column) -> Column:
    """Return the factory hours needed to produce `units` of the row's product, as a bigint."""
    return units.cast("bigint") * F.col("production_time_hours")


def star_rating(rating_sum: Column, review_count: Column) -> Column:
    """Return the mean rating rounded half up to two decimal places, or 0.00 if there are no reviews.

    Integer arithmetic avoids floating-point error, which would round a mean such as 4.015 down.
    """
    hundredths = F.call_function(
        "div", 200 * rating_sum + review_count, 2 * review_count
    )
    return (F.when(review_count > 0, hundredths).otherwise(0) / 100).cast(
        "decimal(3,2)"
    )


def daily_rate(units: Column, days: int) -> Column:
    """Return units per day, truncated (not rounded) to six decimal places."""
    return F.call_function("div", units * _RATE_SCALE, F.lit(days)) / _RATE_SCALE
