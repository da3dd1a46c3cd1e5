"""Join the lead and sale streams to find conversions, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.dates import days_between
from leadhouse.operators.shaping import complete_rows, union_all
from leadhouse.schema import TableSpec, by_id_range
from leadhouse.scratch import materialize
from leadhouse.session import run_in_parallel
from leadhouse.sources.warehouse import Warehouse
from leadhouse.streaming.jobs import StreamJob

CONVERSION_WINDOW_DAYS = 30

# All three tables are partitioned by lead ID, so one set of partitions covers every match for a micro-batch.
SEEN_ENQUIRIES = TableSpec(
    "staging",
    "seen_enquiries",
    "lead_id bigint, created_at timestamp_ntz",
    key=("lead_id", "created_at"),
    slicing=by_id_range("lead_id"),
)
SEEN_RESERVATIONS = TableSpec(
    "staging",
    "seen_reservations",
    "sale_id bigint, lead_id bigint, date_of_reservation timestamp_ntz",
    key=("sale_id", "lead_id", "date_of_reservation"),
    slicing=by_id_range("lead_id"),
)
LEAD_CONVERSIONS = TableSpec(
    "warehouse",
    "lead_conversions",
    """sale_id bigint, lead_id bigint, created_at timestamp_ntz, date_of_reservation timestamp_ntz,
    days_to_reserve int""",
    key=("sale_id", "lead_id", "created_at", "date_of_reservation"),
    slicing=by_id_range("lead_id"),
)


def _date_bucket(column: str, lookback_days: int = 0) -> Column:
    return F.floor(
        (F.unix_date(F.to_date(column)) - lookback_days) / (CONVERSION_WINDOW_DAYS + 1)
    )


def find_conversions_in_window(
    enquiries: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Return reservations made 0 to 30 calendar days after an enquiry for the same lead.

    The join key is the lead ID plus a 31-day bucket, which limits fan-out on hot keys to rows close in time.
    """
    buckets = F.sequence(
        _date_bucket("date_of_reservation", CONVERSION_WINDOW_DAYS),
        _date_bucket("date_of_reservation"),
    )
    return (
        reservations.withColumn("period", F.explode(buckets))
        .join(
            enquiries.withColumn("period", _date_bucket("created_at")),
            ["lead_id", "period"],
        )
        .withColumn(
            "days_to_reserve", days_between("created_at", "date_of_reservation")
        )
        .where(F.col("days_to_reserve").between(0, CONVERSION_WINDOW_DAYS))
        .select(LEAD_CONVERSIONS.columns)
    )


def _union_enquiries_and_reservations(leads: DataFrame, sales: DataFrame) -> DataFrame:
    enquiries = leads.selectExpr("id AS lead_id", "created_at")
    reservations = sales.selectExpr("id AS sale_id", "lead_id", "date_of_reservation")
    return union_all([complete_rows(enquiries), complete_rows(reservations)])


def _update_conversions(warehouse: Warehouse, arrived: DataFrame, batch: str) -> None:
    enquiries = warehouse[SEEN_ENQUIRIES]
    reservations = warehouse[SEEN_RESERVATIONS]
    new_enquiries, new_reservations = (
        complete_rows(arrived.select(table.spec.columns)).distinct()
        for table in (enquiries, reservations)
    )
    partitions = enquiries.slices_of(arrived)
    run_in_parallel(
        warehouse.spark,
        partial(enquiries.append_new, new_enquiries, partitions),
        partial(reservations.append_new, new_reservations, partitions),
    )
    matches = find_conversions_in_window(
        new_enquiries, reservations.read(partitions)
    ).union(find_conversions_in_window(enquiries.read(partitions), new_reservations))
    warehouse[LEAD_CONVERSIONS].append_new(materialize(matches.distinct()), partitions)


# Consumes the lead and sale streams and appends each match exactly once.
CONVERSIONS_JOB = StreamJob(
    "lead-conversions", _update_conversions, _union_enquiries_and_reservations
)
