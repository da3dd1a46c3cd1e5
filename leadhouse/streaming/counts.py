"""Exact running counts of distinct leads.

Distinct counts are not additive, so each job stores deduplicated enquiries partitioned by month and
recomputes the hourly or weekly windows affected by each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.dates import days_between, truncate_to_hour
from leadhouse.operators.merge import semi_join
from leadhouse.operators.shaping import complete_rows
from leadhouse.schema import TableSpec, by_month
from leadhouse.scratch import materialize
from leadhouse.sources.warehouse import Warehouse
from leadhouse.streaming.changes import process_new_events, write_changes
from leadhouse.streaming.jobs import StreamJob

ALLOWED_LATENESS_DAYS = 7
WINDOW_DAYS = 7

HOURLY_ENQUIRIES = TableSpec(
    "staging",
    "hourly_enquiries",
    "hour_start timestamp_ntz, lead_source string, id bigint",
    key=("hour_start", "lead_source", "id"),
    slicing=by_month("hour_start"),
)
HOURLY_LEADS = TableSpec(
    "warehouse",
    "hourly_leads",
    "hour_start timestamp_ntz, lead_source string, lead_count bigint",
    key=("hour_start", "lead_source"),
    slicing=by_month("hour_start"),
)
COMPOUND_ENQUIRIES = TableSpec(
    "staging",
    "compound_enquiries",
    "day date, compound_id bigint, id bigint, customer_id bigint",
    key=("day", "compound_id", "id", "customer_id"),
    slicing=by_month("day"),
)
COMPOUND_DEMAND = TableSpec(
    "warehouse",
    "compound_demand",
    "window_start date, compound_id bigint, lead_count bigint, customer_count bigint",
    key=("window_start", "compound_id"),
    slicing=by_month("window_start"),
)


def _extract_on_time_enquiries(leads: DataFrame) -> DataFrame:
    on_time = complete_rows(leads, "id").where(
        days_between("created_at", "imported_on") <= ALLOWED_LATENESS_DAYS
    )
    return on_time.select(
        truncate_to_hour("created_at").alias("hour_start"), "lead_source", "id"
    )


def _update_hourly_counts(warehouse: Warehouse, arrived: DataFrame, batch: str) -> None:
    enquiries = warehouse[HOURLY_ENQUIRIES]
    hourly_leads = warehouse[HOURLY_LEADS]
    key = HOURLY_LEADS.key

    def recompute_counts(new_events: DataFrame) -> None:
        partitions = enquiries.slices_of(new_events)
        affected_keys = new_events.select(*key).distinct()
        affected = semi_join(
            enquiries.read(partitions), affected_keys, key
        ).unionByName(new_events)
        counts = affected.groupBy(*key).agg(F.count("*").alias("lead_count"))
        write_changes(
            hourly_leads,
            semi_join(hourly_leads.read(partitions), affected_keys, key),
            counts,
        )

    process_new_events(enquiries, arrived, recompute_counts)


def _extract_compound_enquiries(leads: DataFrame) -> DataFrame:
    valid_leads = complete_rows(leads, "id", "compound_id", "created_at")
    return valid_leads.select(
        F.to_date("created_at").alias("day"), "compound_id", "id", "customer_id"
    )


def _explode_sliding_windows(df: DataFrame) -> DataFrame:
    """Emit each row once per sliding window that contains its `day`, adding `window_start`."""
    with_offsets = df.withColumn("days_in", F.explode(F.lit(list(range(WINDOW_DAYS)))))
    return with_offsets.withColumn("window_start", F.date_sub("day", "days_in"))


def _update_weekly_demand(warehouse: Warehouse, arrived: DataFrame, batch: str) -> None:
    enquiries = warehouse[COMPOUND_ENQUIRIES]
    demand = warehouse[COMPOUND_DEMAND]
    key = COMPOUND_DEMAND.key

    def recompute_counts(new_events: DataFrame) -> None:
        windows = materialize(
            _explode_sliding_windows(new_events).select(*key).distinct()
        )
        bounds = windows.selectExpr(
            f"explode(array(window_start, window_start + {WINDOW_DAYS - 1})) AS day"
        )
        affected = semi_join(
            _explode_sliding_windows(
                enquiries.read_near(bounds).unionByName(new_events)
            ),
            windows,
            key,
        )
        counts = affected.groupBy(*key).agg(
            F.count_distinct("id").alias("lead_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        write_changes(
            demand, semi_join(demand.read_near(windows), windows, key), counts
        )

    process_new_events(enquiries, arrived, recompute_counts)


# Counts new leads per hour and source. Rows imported more than a week after lead creation are dropped as late.
HOURLY_COUNTS_JOB = StreamJob(
    "hourly-leads", _update_hourly_counts, _extract_on_time_enquiries
)
# Counts leads and customers per compound over a seven-day window that slides by one day.
WEEKLY_DEMAND_JOB = StreamJob(
    "compound-demand", _update_weekly_demand, _extract_compound_enquiries
)
