"""Tests for warehouse maintenance jobs against hand-computed results. All personal data is fictional."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from leadhouse import schema
from leadhouse.matching import merging
from leadhouse.plans import corrections, daily, dimensions, erasure, facts, held_sales
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse
from tests.building import december, make_rows, make_source_df, write_source
from tests.comparing import assert_same_rows

OVERFLOW_AMOUNT = 2.0**31


def test_lookback_loads_late_arriving_rows_and_ignores_stale_versions(
    spark, warehouse, tmp_path
):
    first_day = date(2022, 12, 20)
    second_day = date(2022, 12, 21)
    leads = make_rows(
        "imported_on id updated_at budget",
        (first_day, 1, december(19), 10.0),
        (first_day, 2, december(15), 20.0),
        (first_day, None, december(18), 1.0),
        (second_day, 1, december(18), 11.0),
        (second_day, 1, december(19), 9.0),
        (second_day, 2, december(17), 21.0),
        (second_day, 3, december(16, 0, 1), 30.0),
        # Boundary case: exactly at the watermark minus the lookback window.
        (second_day, 4, december(16), 40.0),
    )
    source_dir = write_source(tmp_path / "source", raw_leads=leads)
    for day in (first_day, second_day):
        daily.run_daily_load(
            spark, source_dir, warehouse.root, day, facts.LoadOptions(look_back_days=3)
        )
    assert_same_rows(
        warehouse[schema.FCT_LEADS].read().select("lead_id", "budget"),
        [(1, 10), (2, 21), (3, 30)],
    )
    assert warehouse[schema.REJECTED_LEADS].read().count() == 1


def test_reload_quarantine_applies_corrections_idempotently(spark, warehouse):
    leads = make_rows(
        "id updated_at budget",
        (1, december(5), 10.0),
        (2, december(5), 20.0),
        (1, december(6), OVERFLOW_AMOUNT),
        (2, december(4), OVERFLOW_AMOUNT),
        (None, december(3), 30.0),
        (None, december(2), OVERFLOW_AMOUNT),
        (5, december(1), OVERFLOW_AMOUNT),
    )
    lead_corrections = make_rows(
        "correction_id id updated_at new_id new_budget",
        (1, 1, december(6), None, 12.0),
        (2, 1, december(6), None, 11.0),
        (3, 2, december(4), None, 21.0),
        (4, None, december(3), 3, None),
        (5, None, december(2), 4, None),
    )
    lead_corrections = make_source_df(spark, "lead_corrections", lead_corrections)
    facts.load_facts(
        warehouse, facts.LEADS, make_source_df(spark, "raw_leads", leads), "run-1"
    )
    rejected_rows = [(4, 5, "budget", "refused"), (5, None, "budget", "refused")]
    for corrected_rows in (
        [
            (1, 2, None, "overwritten"),
            (2, 3, None, "unchanged"),
            (3, 4, None, "inserted"),
        ],
        [],
    ):
        outcomes_df = corrections.reload_quarantine(
            warehouse, facts.LEADS, lead_corrections
        )
        assert_same_rows(
            outcomes_df.drop("imported_on"), corrected_rows + rejected_rows
        )
        assert_same_rows(
            warehouse[schema.FCT_LEADS].read().select("lead_id", "budget"),
            [(1, 11), (2, 20), (3, 30)],
        )
        quarantined_df = warehouse[schema.REJECTED_LEADS].read().select("id", "reason")
        assert_same_rows(
            quarantined_df, [(None, "budget out_of_range"), (5, "budget out_of_range")]
        )


def test_latest_version_of_held_sale_is_loaded_when_its_lead_arrives(spark, warehouse):
    def load_batch(batch_id, lead_ids, *sales):
        columns = "id lead_id unit_value property_type_id imported_on"
        sales = make_rows(
            columns, *((*sale, 1, date(2022, 12, batch_id)) for sale in sales)
        )
        leads_df = make_source_df(
            spark, "raw_leads", [{"id": lead_id} for lead_id in lead_ids]
        )
        held_sales.load_batch(
            warehouse, leads_df, make_source_df(spark, "raw_sales", sales), batch_id
        )

    load_batch(1, [1], (10, 1, 100.0), (11, 2, 110.0), (12, 3, 120.0))
    for _ in range(2):
        load_batch(2, [2], (10, 1, 101.0), (11, 2, 111.0))
    sales = held_sales.stored_and_held_sales(warehouse).select(
        "sale_id", "unit_value", "arrived_batch", "loaded_batch"
    )
    assert_same_rows(sales, [(10, 100, 1, 1), (11, 111, 1, 2), (12, 120, 1, None)])


def test_merge_customers_builds_golden_record_and_reassigns_leads(spark, warehouse):
    customers = make_rows(
        "customer_id name address phone_number imported_on",
        (1, "Ann", "1 Old St", "999 1234567890", date(2022, 1, 1)),
        (2, "Ann Lee", " ", "+9991234567890", date(2022, 2, 1)),
        (2, None, None, "n/a", date(2022, 3, 1)),
    )
    leads = make_rows(
        "id customer_id do_not_call created_at",
        *((n, n, n == 2, december(1)) for n in (1, 2, 3))
    )
    facts.load_facts(
        warehouse, facts.LEADS, make_source_df(spark, "raw_leads", leads), "run-1"
    )
    pre_merge_leads_df = warehouse[schema.FCT_LEADS].read()
    for _ in range(2):
        merging.merge_customers(
            warehouse, make_source_df(spark, "raw_customers", customers)
        )
    expected_customer = (
        1,
        2,
        "Ann Lee",
        "1 Old St",
        "+9991234567890",
        None,
        2,
        1,
        True,
    )
    assert_same_rows(
        merging.build_merge_report(warehouse, pre_merge_leads_df), [expected_customer]
    )
    assert_same_rows(
        warehouse[schema.FCT_LEADS].read().select("lead_id", "customer_id"),
        [(1, 1), (2, 1), (3, 3)],
    )


def test_erase_customers_removes_pii_from_all_warehouse_files(
    spark, warehouse, tmp_path
):
    old, cutoff = date(2021, 12, 31), date(2022, 1, 1)
    customers = make_rows(
        "customer_id name imported_on",
        (1, "Secret", old),
        (2, "Buyer", old),
        (3, "Recent", cutoff),
    )
    leads = make_rows(
        "id customer_id best_time_to_call created_at imported_on",
        (1, 1, "Secret@mail.test", datetime(2021, 5, 1), old),
        (2, 2, "buyer@mail.test", datetime(2021, 5, 1), old),
    )
    source_dir = write_source(
        tmp_path / "source",
        raw_customers=customers,
        raw_leads=leads,
        raw_sales=[{"lead_id": 2}],
    )
    dataset = Dataset(spark, source_dir)
    facts.load_facts(warehouse, facts.LEADS, dataset.leads, "run-1")
    dimensions.load_customers(warehouse, dataset.customers, dataset.leads, "run-1")
    dormant_customers = erasure.dormant_customers(warehouse, dataset, cutoff)

    unowned_paths = erasure.erase_customers(
        Warehouse(spark, warehouse.root), dormant_customers
    )
    assert len(unowned_paths) == 4 and all(
        Path(path).exists() for path in unowned_paths
    )
    versions = [table.version() for table in warehouse.stored_tables()]
    assert erasure.erase_customers(warehouse, dormant_customers) == []
    assert [table.version() for table in warehouse.stored_tables()] == versions

    file_contents = [
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(warehouse.root).rglob("*.parquet")
    ]
    assert "Secret" not in str(file_contents)
    assert_same_rows(
        warehouse[schema.DIM_CUSTOMER].read().select("name"),
        [(None,), ("Buyer",), ("Recent",)],
    )
    assert_same_rows(
        warehouse[schema.FCT_LEADS].read().select("time_to_call"),
        [("NA",), ("NA - buyer@mail.test",)],
    )
