"""Named queries that run the history jobs on a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadhouse.history import changes, statuses
from leadhouse.scratch import publish, new_scratch_dir
from leadhouse.sources.dataset import GO_LIVE_DATE, Dataset


def lead_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: date = GO_LIVE_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the leads inserted or updated since a date, with the columns that changed."""
    changes_df = changes.lead_changes(Dataset(spark, data_dir).leads, since)
    return publish(changes_df, output_dir or new_scratch_dir(spark, "lead-changes"))


def lead_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each lead's status and agent."""
    periods_df = statuses.status_periods(Dataset(spark, data_dir).leads)
    return publish(periods_df, output_dir or new_scratch_dir(spark, "lead-history"))


def lead_state_at_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent, status and budget of each sale's lead as of the reservation time."""
    source = Dataset(spark, data_dir)
    return statuses.state_at_reservation(source.leads, source.sales)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and the mean time spent in the previous status."""
    return statuses.status_transitions(Dataset(spark, data_dir).leads)


def open_lead_backlog(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2021, 1, 1),
    end_date: date = date(2022, 12, 31),
) -> DataFrame:
    """Count open leads per day, department and status."""
    source = Dataset(spark, data_dir)
    return statuses.open_backlog(source.leads, source.agents, start_date, end_date)
