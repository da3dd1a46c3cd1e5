"""Reconstruct each lead's status and agent history, which the load discards when it overwrites rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.functions.amounts import to_int_amount
from leadhouse.functions.dates import seconds_between, timestamp_ntz_literal
from leadhouse.functions.leads import is_open
from leadhouse.operators.joins import as_of_join
from leadhouse.operators.ordered import OrderedGroups, lead_row, row_number, lag_row
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.spans import totals_per_step
from leadhouse.operators.versions import (
    current_sales,
    dated_lead_rows,
    keep_first,
    prefilter_leads_by_sales,
    lead_timeline,
)


def _group_by_lead(df: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(df, ["lead_id"], ["changed_at"])


def status_periods(leads_df: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 periods for each lead's status and agent. The current period is open-ended."""
    tracked_columns = ("status_name", "user_id")
    periods = (
        _group_by_lead(lead_timeline(leads_df, *tracked_columns))
        .with_scans(before=lag_row(*tracked_columns))
        .where(~F.col("before").eqNullSafe(F.struct(*tracked_columns)))
        .with_scans(period_no=row_number(), after=lead_row("changed_at"))
    )
    return periods.rows.select(
        "lead_id",
        F.col("period_no").cast("int"),
        *tracked_columns,
        F.col("changed_at").alias("valid_from"),
        F.col("after.changed_at").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
    )


def status_changes(leads_df: DataFrame, *columns: str) -> OrderedGroups:
    """Return the rows where a lead enters a new status. Rows with a null status are skipped.

    `before` holds the previous row's status and `columns`, and is null for a lead's first status.
    """
    timeline_df = complete_rows(
        lead_timeline(leads_df, "status_name", *columns), "status_name"
    )
    return (
        _group_by_lead(timeline_df)
        .with_scans(before=lag_row("status_name", *columns))
        .where("status_name IS DISTINCT FROM before.status_name")
    )


def status_transitions(leads_df: DataFrame) -> DataFrame:
    """Compute the frequency of each status transition and the mean time spent in the previous status."""
    transitions_df = (
        status_changes(leads_df)
        .with_scans(stay=lag_row("changed_at"))
        .rows.where("stay IS NOT NULL")
    )
    totals_df = transitions_df.groupBy(
        F.col("before.status_name").alias("from_status"),
        F.col("status_name").alias("to_status"),
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct("lead_id").alias("lead_count"),
        F.sum(seconds_between(F.col("stay.changed_at"), F.col("changed_at")))
        .cast("double")
        .alias("seconds"),
    )
    return totals_df.withColumns(
        {
            "share": F.col("moves")
            / F.sum("moves").over(Window.partitionBy("from_status")),
            "mean_hours": F.col("seconds") / F.col("moves") / 3600,
        }
    ).drop("seconds")


def state_at_reservation(leads_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Join each sale to its lead's agent, status and budget as of the reservation time."""
    lead_states_df = (
        lead_timeline(
            prefilter_leads_by_sales(sales_df, leads_df),
            "user_id",
            "status_name",
            "budget",
        )
        .withColumnRenamed("changed_at", "state_time")
        .withColumn("budget", to_int_amount("budget"))
    )
    reservations_df = current_sales(sales_df, "lead_id", "date_of_reservation")
    joined_df = as_of_join(
        reservations_df,
        lead_states_df,
        "lead_id",
        "sale_id",
        "date_of_reservation",
        "state_time",
    )
    return joined_df.drop("date_of_reservation")


def open_backlog(
    leads_df: DataFrame, agents_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count open leads by department and status at the end of each day in an inclusive date range."""
    end_exclusive = end_date + timedelta(days=1)
    epoch_day = F.unix_date(F.greatest(F.to_date("changed_at"), F.lit(start_date)))
    versions_df = (
        dated_lead_rows(leads_df)
        .where(F.col("changed_at") < timestamp_ntz_literal(end_exclusive))
        .withColumn("day", epoch_day)
    )
    end_of_day_df = keep_first(
        versions_df, ["lead_id", "day"], ["changed_at DESC"], ["user_id", "status_name"]
    )
    periods_df = (
        OrderedGroups.of(end_of_day_df, ["lead_id"], ["day"])
        .with_scans(after=lead_row("day"))
        .rows
    )
    open_periods_df = (
        periods_df.where(is_open())
        .join(agents_df.select("user_id", "department"), "user_id", "left")
        .withColumns(
            {
                "until": F.coalesce("after.day", F.unix_date(F.lit(end_exclusive))),
                "open_leads": F.lit(1),
            }
        )
    )
    daily_counts_df = totals_per_step(
        open_periods_df, ["department", "status_name"], "day", "until", ["open_leads"]
    )
    return daily_counts_df.select(
        F.date_from_unix_date("day").alias("snapshot_date"),
        "department",
        "status_name",
        "open_leads",
    )
