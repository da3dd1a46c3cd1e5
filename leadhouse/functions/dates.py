"""Date and TIMESTAMP_NTZ expressions. None of them depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sources' sentinel for an unknown date, and the high-water mark of an empty table.
MIN_TIMESTAMP = datetime(1900, 1, 1)

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(column: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(column), "month")


def truncate_to_quarter(column: Column | str) -> Column:
    """Return the first day of the quarter."""
    return F.trunc(F.to_date(column), "quarter")


def truncate_to_hour(column: str) -> Column:
    """Truncate the timestamp to the hour, avoiding `date_trunc`, which converts through the session time zone."""
    return F.to_date(column).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(column)
    )


def month_number(column: Column | str) -> Column:
    """Return the number of calendar months since January 1970."""
    date_col = F.to_date(column)
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_from_number(number: Column | str) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return F.add_months(F.lit(date(1970, 1, 1)), number)


def day_of_week(column: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(F.to_date(column)) - 1


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def date_key(column: Column | str) -> Column:
    """Return the date dimension key, an integer in yyyyMMdd format."""
    date_col = F.to_date(column)
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd key to a date. This is the inverse of `date_key`."""
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)
