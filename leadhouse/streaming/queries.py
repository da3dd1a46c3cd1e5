"""Named queries that run the streaming jobs over a source directory.

Each query replays the source into a new scratch warehouse. Rows are delivered in a few batches, in import
order, and the stream is restarted between batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.operators.shaping import union_all
from leadhouse.scratch import new_scratch_dir
from leadhouse.sources.csv_files import CsvFolder, find_unused_line_separator
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse
from leadhouse.streaming import alerts, conversions, counts, loads, sessions
from leadhouse.streaming.jobs import LandingZone, StreamJob

NUM_REPLAY_BATCHES = 3


def _import_periods(*tables: DataFrame) -> list[Column]:
    """Return predicates that split the tables' import date range into consecutive periods of equal length."""
    day = F.col("imported_on")
    min_date, max_date = (
        union_all(df.select(day) for df in tables).agg(F.min(day), F.max(day)).first()
    )
    if min_date is None:
        return []
    interval = timedelta(days=(max_date - min_date).days // NUM_REPLAY_BATCHES + 1)
    starts = [min_date + n * interval for n in range(NUM_REPLAY_BATCHES)]
    return [
        (day >= F.lit(start)) & (day < F.lit(start + interval))
        for start in starts
        if start <= max_date
    ]


def replay(job: StreamJob, *tables: DataFrame) -> Warehouse:
    """Replay source tables through a streaming job and return the populated warehouse."""
    spark = tables[0].sparkSession
    warehouse = Warehouse.scratch(spark)
    landing_zones = [
        LandingZone(spark, new_scratch_dir(spark, "inbox"), df.schema.toDDL())
        for df in tables
    ]
    for period in _import_periods(*tables):
        for zone, df in zip(landing_zones, tables):
            zone.deliver(df.where(period))
        job.catch_up(warehouse, *(zone.stream() for zone in landing_zones))
    return warehouse


def _read_leads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Dataset(spark, data_dir).leads.select(
        "id", "created_at", *columns, "imported_on"
    )


def stream_lead_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead facts built by streaming upserts, including late-arriving changes."""
    facts = replay(loads.LEAD_UPSERT_JOB, Dataset(spark, data_dir).leads)[
        schema.FCT_LEADS
    ].read()
    keys = ("lead_id", "customer_id", "user_id", "compound_id", "lead_type_id")
    return facts.select(
        *keys, "budget", "do_not_call", "status_name", "created_at", "updated_at"
    )


def stream_sale_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale facts, with each sale appended once on first arrival."""
    return replay(loads.SALE_APPEND_JOB, Dataset(spark, data_dir).sales)[
        schema.FCT_SALES
    ].read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sale files from a watched directory and return accepted and rejected line counts per file."""
    lines = Dataset(spark, data_dir).sale_lines
    name = F.col("file_name")
    warehouse = Warehouse.scratch(spark)
    csv_folder = CsvFolder(
        new_scratch_dir(spark, "csv"), find_unused_line_separator(lines)
    )
    first, last = lines.agg(F.min(name), F.max(name)).first()
    for file_filter in (
        name == first,
        (name > first) & (name < last),
        (name > first) & (name == last),
    ):
        csv_folder.add_files(lines.where(file_filter), schema.SALE_RECORD_DDL)
        loads.SALE_CSV_INGEST_JOB.catch_up(warehouse, csv_folder.line_stream(spark))
    return loads.sale_file_tally(warehouse)


def stream_hourly_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new leads per hour and source, allowing rows to arrive up to a week late."""
    return replay(
        counts.HOURLY_COUNTS_JOB, _read_leads(spark, data_dir, "lead_source")
    )[counts.HOURLY_LEADS].read()


def stream_compound_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads and customers per compound over a seven-day sliding window."""
    warehouse = replay(
        counts.WEEKLY_DEMAND_JOB,
        _read_leads(spark, data_dir, "compound_id", "customer_id"),
    )
    enriched = (
        warehouse[counts.COMPOUND_DEMAND]
        .read()
        .join(Dataset(spark, data_dir).compounds, "compound_id", "left")
    )
    return enriched.selectExpr(
        "window_start",
        "compound_id",
        "name AS compound_name",
        "lead_count",
        "customer_count",
    )


def stream_lead_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lead and sale streams to find sales reserved within 30 days of the enquiry."""
    sales = Dataset(spark, data_dir).sales.select(
        "id", "lead_id", "date_of_reservation", "imported_on"
    )
    return replay(conversions.CONVERSIONS_JOB, _read_leads(spark, data_dir), sales)[
        conversions.LEAD_CONVERSIONS
    ].read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's enquiries, allowing gaps of up to 30 minutes."""
    return replay(sessions.SESSIONS_JOB, _read_leads(spark, data_dir, "customer_id"))[
        sessions.CUSTOMER_SESSIONS
    ].read()


def stream_uncontacted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads not contacted within 48 hours, whether still waiting or contacted late."""
    warehouse = replay(
        alerts.ALERTS_JOB, _read_leads(spark, data_dir, "date_of_last_contact")
    )
    return warehouse[alerts.UNCONTACTED_ALERTS].read()
