"""Expressions for monetary amounts. The sources store doubles; the warehouse stores 32-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int_amount(column: str) -> Column:
    """Truncate the amount toward zero. Return null if it is null, NaN or overflows a 32-bit integer."""
    return F.col(column).try_cast("int")


def amount_or_zero(column: str) -> Column:
    """Return the integer amount, or 0 if it is null or invalid, for use in sums."""
    return F.coalesce(to_int_amount(column), F.lit(0))


def positive_amount(column: str) -> Column:
    """Return the integer amount if it is at least 1, otherwise null, for use in means and medians."""
    amount = to_int_amount(column)
    return F.when(amount > 0, amount)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond 2**53, where double division loses precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_percent(count: Column, percent: int) -> Column:
    """Return `percent` percent of a non-negative `count`, rounded up to an integer."""
    return integer_divide(count.cast("bigint") * percent + 99, 100)
