"""Business rules and defaults for the brokerage's codes on lead and sale rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadhouse.functions.dates import MIN_TIMESTAMP, timestamp_ntz_literal

UNKNOWN_ID = 0
DEFAULT_LEAD_TYPE = 1
WON = "Won"
LOST = "Lost"


def id_or_unknown(column: str) -> Column:
    """Return the id, mapping null to the dimension's unknown member."""
    return F.coalesce(column, F.lit(UNKNOWN_ID)).alias(column)


def lead_type_or_default() -> Column:
    """Return the lead type, mapping null to the default type."""
    return F.coalesce("lead_type_id", F.lit(DEFAULT_LEAD_TYPE)).alias("lead_type_id")


def is_set(flag_column: str) -> Column:
    """Return the flag's value, treating null as false."""
    return F.coalesce(flag_column, F.lit(False))


def is_open() -> Column:
    """Return whether the lead is neither won nor lost. A null status counts as open."""
    return ~F.coalesce(F.col("status_name").isin(WON, LOST), F.lit(False))


def has_reservation_date() -> Column:
    """Return a predicate for sales whose reservation date is non-null and later than the sentinel date."""
    return F.col("date_of_reservation") > timestamp_ntz_literal(MIN_TIMESTAMP)
