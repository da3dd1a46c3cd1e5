"""Test streaming jobs with out-of-order data and crashes, which a normal replay does not cover."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadhouse.definitions import load_sql_definition
from leadhouse.schema import (
    FCT_LEADS,
    FCT_SALES,
    REJECTED_LEADS,
    SALE_RECORD_DDL,
    RAW_SALE_DDL,
    parse_column_types,
)
from leadhouse.sources.csv_files import CsvFolder
from leadhouse.streaming import alerts, counts, loads, queries, sessions
from leadhouse.streaming.jobs import LandingZone, StreamJob
from tests.building import december, make_rows, make_source_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import measure_io_rows

ORDER_INDEPENDENT_QUERIES = [
    queries.stream_lead_upsert,
    queries.stream_hourly_leads,
    queries.stream_compound_demand,
    queries.stream_lead_conversions,
    queries.stream_customer_sessions,
    queries.stream_uncontacted_alerts,
]


@pytest.mark.parametrize(
    "query",
    [*ORDER_INDEPENDENT_QUERIES, queries.stream_sale_append, queries.stream_csv_ingest],
)
def test_crash_after_batch_write_does_not_change_results(
    spark, awkward_dir, monkeypatch, query
):
    original_catch_up = StreamJob.catch_up
    started_jobs = []

    def crash_on_second_start(job, warehouse, *streams):
        def apply_and_crash(*args):
            job.apply(*args)
            raise InterruptedError

        started_jobs.append(job)
        if len(started_jobs) == 2:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                original_catch_up(
                    replace(job, apply=apply_and_crash), warehouse, *streams
                )
        original_catch_up(job, warehouse, *streams)

    monkeypatch.setattr(StreamJob, "catch_up", crash_on_second_start)
    if query in ORDER_INDEPENDENT_QUERIES:
        in_first_batch = F.xxhash64("id", "imported_on") > 0
        monkeypatch.setattr(
            queries,
            "_import_periods",
            lambda *tables: [in_first_batch, ~in_first_batch],
        )
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, load_sql_definition(query)
    )
    assert len(started_jobs) > 1


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path, warehouse):
    landing = LandingZone(spark, str(tmp_path / "inbox"), RAW_SALE_DDL)
    streaming_query = loads.SALE_APPEND_JOB.start(
        warehouse, landing.stream(), every="100 milliseconds"
    )
    try:
        for sale_id in (1, 2):
            landing.deliver(
                make_source_df(
                    spark,
                    "raw_sales",
                    [{"id": sale_id, "lead_id": 1, "property_type_id": 1}],
                )
            )
            streaming_query.processAllAvailable()
            assert warehouse[FCT_SALES].read().count() == sale_id
    finally:
        streaming_query.stop()


def take(job, warehouse, *leads):
    job.apply(
        warehouse,
        job.select(make_source_df(warehouse.spark, "raw_leads", list(leads))),
        "batch",
    )


def test_new_lead_writes_only_one_fact_row_and_one_version_row(spark, warehouse):
    leads = [{"id": n, "updated_at": december(1)} for n in range(100)]
    _, rows_written = measure_io_rows(
        spark, lambda: take(loads.LEAD_UPSERT_JOB, warehouse, *leads)
    )
    assert rows_written == 2 * len(leads)
    assert warehouse[FCT_LEADS].read().count() == len(leads)


def test_lead_upsert_drops_stale_versions_early_and_retains_all_rejected_rows(spark):
    valid = [(1, float(day), december(day)) for day in range(1, 6)] + [
        (1, 9.0, december(5)),
        (1, 0.0, None),
    ]
    rejected = [(1, 1e10, december(9)), (None, 1.0, december(1))] * 2
    batch_sizes = []

    def count_and_apply(warehouse, batch_df, batch_name):
        batch_sizes.append(batch_df.count())
        loads.LEAD_UPSERT_JOB.apply(warehouse, batch_df, batch_name)

    leads = make_source_df(
        spark, "raw_leads", make_rows("id budget updated_at", *valid, *rejected)
    )
    warehouse = queries.replay(
        replace(loads.LEAD_UPSERT_JOB, apply=count_and_apply), leads
    )
    assert_same_rows(
        warehouse[FCT_LEADS].read().select("lead_id", "budget", "updated_at"),
        [(1, 5, december(5))],
    )
    assert_same_rows(
        warehouse[REJECTED_LEADS].read().select("id", "budget", "updated_at"), rejected
    )
    assert batch_sizes == [1 + len(rejected)]


def test_late_event_merges_two_sessions_across_month_boundary(warehouse):
    start = datetime(2022, 11, 30, 23, 40)
    first, late, last = (
        {"id": n % 2, "customer_id": 1, "created_at": start + timedelta(minutes=30 * n)}
        for n in range(3)
    )
    take(sessions.SESSIONS_JOB, warehouse, first, last)
    assert warehouse[sessions.CUSTOMER_SESSIONS].read().count() == 2
    take(sessions.SESSIONS_JOB, warehouse, late)
    assert_same_rows(
        warehouse[sessions.CUSTOMER_SESSIONS].read(),
        [(1, start, december(1, 0, 40), 2)],
    )


def test_alert_fires_on_timeout_and_is_retracted_by_late_data(warehouse):
    def ingest_and_get_alerts(day, **lead):
        take(alerts.ALERTS_JOB, warehouse, {"imported_on": date(2022, 12, day), **lead})
        return [
            (row.lead_id, row.alert_state)
            for row in warehouse[alerts.UNCONTACTED_ALERTS].read().collect()
        ]

    assert ingest_and_get_alerts(3, id=1, created_at=december(1)) == []
    assert ingest_and_get_alerts(4, id=2**40) == [(1, "waiting")]
    assert ingest_and_get_alerts(2, id=1, date_of_last_contact=december(3, 0, 1)) == [
        (1, "reached_late")
    ]
    assert ingest_and_get_alerts(9, id=1, date_of_last_contact=december(3)) == []


def test_batch_does_not_rewrite_counts_for_other_months(warehouse):
    demand = warehouse[counts.COMPOUND_DEMAND]
    take(
        counts.WEEKLY_DEMAND_JOB,
        warehouse,
        {"id": 1, "compound_id": 1, "created_at": datetime(2022, 10, 15)},
    )
    october_folders = demand.live_folders()
    take(
        counts.WEEKLY_DEMAND_JOB,
        warehouse,
        {"id": 2, "compound_id": 1, "created_at": december(2)},
    )
    assert demand.live_folders({"2022-10-01"}) == october_folders
    assert demand.read().count() == 14


@pytest.mark.parametrize(
    "job",
    [
        loads.LEAD_UPSERT_JOB,
        alerts.ALERTS_JOB,
        sessions.SESSIONS_JOB,
        counts.WEEKLY_DEMAND_JOB,
        counts.HOURLY_COUNTS_JOB,
    ],
)
def test_duplicate_rows_cause_no_writes_and_new_rows_rewrite_no_partitions(
    warehouse, job
):
    first, second = (
        {
            "id": n,
            "customer_id": n,
            "compound_id": n,
            "created_at": datetime(2022, 11, 25, n),
        }
        for n in (1, 2)
    )
    take(job, warehouse, first)
    versions = {table.spec.name: table.version() for table in warehouse.stored_tables()}
    take(job, warehouse, first, first)
    assert {
        table.spec.name: table.version() for table in warehouse.stored_tables()
    } == versions
    take(job, warehouse, first, second)
    assert not [
        folder for folder in warehouse.superseded_folders() if "slice=" in folder
    ]


def test_late_event_does_not_rewrite_sessions_for_later_months(warehouse):
    table = warehouse[sessions.CUSTOMER_SESSIONS]
    start = datetime(2022, 9, 15)
    take(
        sessions.SESSIONS_JOB,
        warehouse,
        *({"id": 1, "customer_id": 1, "created_at": ts} for ts in (start, december(9))),
    )
    december_folders = table.live_folders({"2022-12-01"})
    take(
        sessions.SESSIONS_JOB,
        warehouse,
        {"id": 2, "customer_id": 1, "created_at": start},
    )
    assert table.live_folders({"2022-12-01"}) == december_folders
    assert_same_rows(
        table.read(), [(1, start, start, 2), (1, december(9), december(9), 1)]
    )


def test_max_files_splits_backlog_into_micro_batches(spark, tmp_path, warehouse):
    landing = LandingZone(spark, str(tmp_path / "inbox"), "id bigint")
    sizes = []
    landing.deliver(spark.range(3, numPartitions=3))
    StreamJob("sizes", lambda _, df, batch: sizes.append(df.count())).catch_up(
        warehouse, landing.stream(max_files=2)
    )
    assert sizes == [2, 1]


def test_restarted_stream_ingests_only_new_files_regardless_of_mtime(
    spark, tmp_path, warehouse
):
    input_dir = tmp_path / "watched"
    header = ",".join(parse_column_types(SALE_RECORD_DDL))
    input_dir.mkdir()
    for day in (1, 2):
        (input_dir / f"{day}.csv").write_text(
            f"{header}\n{day},1,2022-12-0{day}{',' * 11}\ncut short\n"
        )
        os.utime(input_dir / f"{day}.csv", (0, 10**9 / day))
        loads.SALE_CSV_INGEST_JOB.catch_up(
            warehouse, CsvFolder(str(input_dir)).line_stream(spark)
        )
    assert_same_rows(
        loads.sale_file_tally(warehouse),
        [(f"{day}.csv", 1, 1, december(day)) for day in (1, 2)],
    )
