"""Calendar period helpers, all independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week(day: Column | str) -> Column:
    """Return the week of the calendar year, 1 to 54. Weeks start on Sunday and week 1 contains 1 January."""
    days_before_new_year = F.dayofweek(F.trunc(day, "year")) - 1
    return F.ceil((F.dayofyear(day) + days_before_new_year) / 7).cast("int")


def month_label(day: Column | str) -> Column:
    """Format a date as a month label, e.g. 2025-03."""
    return F.concat(
        year_label(day), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0")
    )


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, e.g. 2025-Q1."""
    return F.concat(year_label(day), F.lit("-Q"), F.quarter(day).cast("string"))


def year_label(day: Column | str) -> Column:
    """Format a date as a year label, e.g. 2025."""
    return F.year(day).cast("string")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), start_of_day(F.to_date(timestamp))
    )


def start_of_day(day: Column) -> Column:
    """Convert a date to a `timestamp_ntz` at midnight."""
    return day.cast("timestamp_ntz")


def to_utc_instant(timestamp: Column | str) -> Column:
    """Interpret a `timestamp_ntz` as UTC and convert it to `timestamp`, the only type watermarks accept."""
    return F.timestamp_micros(
        F.timestamp_diff(
            "MICROSECOND", start_of_day(F.lit(date(1970, 1, 1))), timestamp
        )
    )


def days_since(as_of: datetime, day: Column | str) -> Column:
    """Return the calendar days from `day` to the date of `as_of`; negative when `day` is later."""
    return F.datediff(F.lit(as_of.date()), day)


def lookback_start_date(as_of: datetime, days: int) -> date:
    """Return the earliest date that starts no more than `days` days before `as_of`."""
    start = as_of - timedelta(days=days)
    return (
        start.date() if start.time() == time.min else start.date() + timedelta(days=1)
    )
