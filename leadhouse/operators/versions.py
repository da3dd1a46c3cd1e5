"""Deduplicate versioned source records to one row per key.

Ties are broken by sorting the remaining columns ascending, nulls last, so the result is deterministic
regardless of partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.joins import prefilter


def window_sql(
    keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> str:
    """Return a SQL window spec partitioned by `keys` and sorted by `order_by`, with `columns` as tie-breakers."""
    tie_breakers = [f"{name} NULLS LAST" for name in columns if name not in keys]
    return f"(PARTITION BY {', '.join(keys)} ORDER BY {', '.join([*order_by, *tie_breakers])})"


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the first row per key, sorted by the SQL expressions in `order_by`.

    If `columns` is given, only the keys and those columns are returned. Columns after the last selected
    one cannot affect the result and are not read.

    Spark plans this as a group limit on both sides of the shuffle: each map task emits at most one row
    per key, so even a key with billions of versions causes no skew.
    """
    input_cols = df.columns
    output_cols = [*keys, *columns] if columns else input_cols
    tie_break_cols = (
        input_cols[: max(input_cols.index(name) for name in columns) + 1]
        if columns
        else input_cols
    )
    row_number_expr = (
        f"row_number() OVER {window_sql(keys, order_by, tie_break_cols)} AS _place"
    )
    return (
        df.selectExpr("*", row_number_expr).where("_place = 1").selectExpr(*output_cols)
    )


def _latest_per_key(
    df: DataFrame, key: str, timestamp_col: str, columns: Sequence[str]
) -> DataFrame:
    return keep_first(
        df.where(f"{key} IS NOT NULL"),
        [key],
        [f"{timestamp_col} DESC NULLS LAST"],
        columns,
    )


def latest_lead_rows(leads: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently updated row for each lead, keeping the source column names."""
    return _latest_per_key(leads, "id", "updated_at", columns)


def latest_sale_rows(sales: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently imported row for each sale, keeping the source column names."""
    return _latest_per_key(sales, "id", "imported_on", columns)


def current_leads(leads: DataFrame, *columns: str) -> DataFrame:
    """Return `lead_id` and the given columns from the latest version of each lead."""
    return latest_lead_rows(leads, *columns).withColumnRenamed("id", "lead_id")


def current_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Return `sale_id` and the given columns from the latest version of each sale."""
    return latest_sale_rows(sales, *columns).withColumnRenamed("id", "sale_id")


def current_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """Return `customer_id` and the given columns from each customer's most recently imported row."""
    return _latest_per_key(customers, "customer_id", "imported_on", columns)


def prefilter_leads_by_sales(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Prefilter lead rows to a superset of those with a sale, to avoid sorting the unsold majority."""
    return prefilter(leads, "id", sales.select("lead_id"))


def dated_lead_rows(leads: DataFrame) -> DataFrame:
    """Return source rows with a non-null id and timestamp, exposed as `lead_id` and `changed_at`."""
    timestamped = leads.withColumn("changed_at", F.coalesce("updated_at", "created_at"))
    return timestamped.where(
        "id IS NOT NULL AND changed_at IS NOT NULL"
    ).withColumnRenamed("id", "lead_id")


def lead_timeline(leads: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `lead_id` and `changed_at`, with the given columns as of that timestamp."""
    return keep_first(
        dated_lead_rows(leads), ["lead_id", "changed_at"], columns=columns
    )
