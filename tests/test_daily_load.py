"""Tests for the daily load, using a two-day scenario with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from leadhouse import schema
from leadhouse.errors import DuplicateKeyError, InvalidRowsError, OrphanKeyError
from leadhouse.plans import daily, extract, monthly_sales
from leadhouse.plans.facts import LoadOptions
from leadhouse.plans.sale_edits import merge_sale_edits
from leadhouse.quality.queries import check_foreign_keys, validate_source_rows
from leadhouse.sources.warehouse import Warehouse
from tests.building import december, make_source_df, write_source
from tests.comparing import assert_same_rows

DAY_ONE = date(2022, 12, 6)
DAY_TWO = date(2022, 12, 8)

LEAD_COLUMNS = "imported_on id user_id lead_type_id lead_type budget status_name created_at updated_at".split()
LEADS = [
    (DAY_ONE, 1, 7, 1, "Primary", 2500000.9, "New", december(1, 9), december(1, 9)),
    (DAY_ONE, 2, None, 2, "Resale", None, "New", december(2, 10), december(2, 10)),
    (
        DAY_ONE,
        2,
        None,
        2,
        "Resale",
        None,
        "Contacted",
        december(2, 10),
        december(4, 12),
    ),
    (DAY_ONE, 3, 7, None, None, 100.0, None, december(3, 8), None),
    # Both timestamps are null, so never extracted.
    (DAY_ONE, 4, 7, 1, "Primary", 100.0, "New", None, None),
    (DAY_TWO, 1, 7, 1, "Direct", 2500000.9, "Won", december(1, 9), december(6, 9)),
    # Past the created_at watermark only.
    (DAY_TWO, 5, 7, 2, "Resale", 100.0, "New", december(3, 9), december(3, 9)),
    # Equal to both watermarks, so not extracted.
    (DAY_TWO, 6, 7, 2, "Resale", 100.0, "New", december(3, 8), december(4, 12)),
    (DAY_TWO, None, 7, 2, "Resale", 2.0**31, "New", december(5), december(5)),
]
SALE_COLUMNS = (
    "imported_on id lead_id date_of_reservation date_of_contraction property_type_id property_type unit_value "
    "years_of_payment"
).split()
SALES = [
    (DAY_ONE, 10, 1, december(3), december(20), 1, "Apartment", 3000000.7, 7.25),
    (DAY_ONE, 11, 2, december(5, 14, 30), None, 2, "Villa", None, None),
    (DAY_ONE, 12, 3, None, None, 3, "Office", 1.0, 1.0),
    # Extracted again, but existing sales are not updated.
    (DAY_TWO, 11, 2, december(5, 14, 30), december(28), 2, "Villa", None, None),
    # Equal to the watermark.
    (DAY_TWO, 13, 1, december(5), None, 1, "Apartment", 1.0, 1.0),
    (DAY_TWO, 14, 5, december(7, 11), None, 1, "Apartment", 1.0, 1.0),
    (DAY_TWO, 15, None, december(7, 12), None, None, None, 1.0, 999.95),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("story"),
        raw_leads=[dict(zip(LEAD_COLUMNS, row)) for row in LEADS],
        raw_sales=[dict(zip(SALE_COLUMNS, row)) for row in SALES],
        lead_types=[{"lead_type_id": 1, "lead_type": "Old", "description": "keep me"}],
    )


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    """Return a warehouse with both daily loads applied."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    for day in (DAY_ONE, DAY_TWO):
        daily.run_daily_load(spark, source, warehouse.root, day)
    return warehouse


def get_live_folders(warehouse, specs=schema.WAREHOUSE_TABLES):
    return {spec.name: warehouse[spec].live_folders() for spec in specs}


def test_leads_are_upserted_with_defaults_for_nulls(loaded):
    leads = loaded[schema.FCT_LEADS].read()
    assert_same_rows(
        leads.select("lead_id", "user_id", "lead_type_id", "budget", "status_name"),
        [
            (1, 7, 1, 2500000, "Won"),
            (2, 0, 2, 0, "Contacted"),
            (3, 7, 1, 100, None),
            (5, 7, 2, 100, "New"),
        ],
    )
    assert daily.read_watermarks(loaded) == (
        december(6, 9),
        december(3, 9),
        date(2022, 12, 7),
    )


def test_sales_are_append_only(loaded):
    sales = loaded[schema.FCT_SALES].read()
    assert_same_rows(
        sales.select(
            "sale_id",
            "date_of_reservation_id",
            "date_of_contraction_id",
            "unit_value",
            "years_of_payment",
        ),
        [
            (10, 20221203, 20221220, 3000000, Decimal("7.3")),
            (11, 20221205, None, 0, 0),
            (14, 20221207, None, 1, 1),
        ],
    )
    assert extract.sales_mark(sales) == date(2022, 12, 7)
    assert not loaded[schema.FCT_SALES].superseded_folders()


def test_type_dimensions_update_labels_and_preserve_descriptions(loaded):
    assert_same_rows(
        loaded[schema.DIM_LEAD_TYPE].read(),
        [(1, "Direct", "keep me"), (2, "Resale", None)],
    )
    assert_same_rows(
        loaded[schema.DIM_PROPERTY_TYPE].read(), [(1, "Apartment"), (2, "Villa")]
    )


def test_invalid_rows_are_quarantined_with_all_reasons(loaded):
    assert_same_rows(
        loaded[schema.REJECTED_LEADS].read().select("batch", "reason", "budget"),
        [("run-2", "id missing; budget out_of_range", 2.0**31)],
    )
    assert_same_rows(
        loaded[schema.REJECTED_SALES].read().select("id", "reason"),
        [
            (
                15,
                "lead_id missing; property_type_id missing; years_of_payment out_of_range",
            )
        ],
    )


def test_each_run_records_row_counts(loaded):
    assert_same_rows(
        loaded[daily.LOAD_RUNS].read().where("run_no = 2").drop("run_no"),
        [
            ("fct_leads", 3, 1, 1, 1, 4),
            ("fct_sales", 4, 1, 1, 0, 3),
            ("dim_lead_type", 2, 0, 0, 2, 2),
            ("dim_property_type", 2, 0, 0, 2, 2),
        ],
    )


def test_orphan_keys_are_reported_unless_parent_is_loaded_in_same_run(loaded):
    assert_same_rows(
        loaded[daily.LOAD_ORPHANS].read().where("run_no = 2").drop("run_no"),
        [
            ("fct_leads", "user_id", 7, 2),
            ("fct_leads", "compound_id", 0, 2),
            ("fct_sales", "compound_id", 0, 1),
            ("fct_sales", "date_of_reservation_id", 20221207, 1),
        ],
    )


def test_registered_facts_are_queryable_and_survive_drop_database(spark, loaded):
    loaded.register("story")
    assert_same_rows(
        spark.table("story_warehouse.fct_sales"), loaded[schema.FCT_SALES].read()
    )
    spark.sql("DROP DATABASE story_warehouse CASCADE")
    assert loaded[schema.FCT_SALES].read().count() == 3


def test_empty_batch_leaves_staging_and_target_tables_unchanged(
    spark, source, empty_dir, warehouse
):
    daily.run_daily_load(spark, source, warehouse.root, DAY_ONE)
    tables = [*daily.STAGING, *daily.STAGING.values()]
    before = get_live_folders(warehouse, tables)
    counts = daily.run_daily_load(spark, empty_dir, warehouse.root)
    assert get_live_folders(warehouse, tables) == before
    assert_same_rows(
        counts.where("table_name = 'fct_leads'"), [(2, "fct_leads", 0, 0, 0, 0, 3)]
    )


@pytest.mark.parametrize("last_table", ["dim_lead_type", "fct_leads", "fct_sales"])
def test_resumed_run_matches_uninterrupted_run(
    spark, source, warehouse, loaded, last_table
):
    def interrupt(table_name):
        if table_name == last_table:
            raise InterruptedError

    daily.run_daily_load(spark, source, warehouse.root, DAY_ONE)
    with pytest.raises(InterruptedError):
        daily.run_daily_load(
            spark, source, warehouse.root, DAY_TWO, on_published=interrupt
        )
    daily.run_daily_load(spark, source, warehouse.root, DAY_TWO)
    for spec in (
        *daily.STAGING,
        schema.REJECTED_LEADS,
        schema.REJECTED_SALES,
        daily.LOAD_RUNS,
        daily.LOAD_ORPHANS,
    ):
        assert_same_rows(warehouse[spec].read(), loaded[spec].read())


def test_next_run_after_interruption_loads_both_days(spark, source, warehouse, loaded):
    def interrupt(table_name):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        daily.run_daily_load(
            spark, source, warehouse.root, DAY_ONE, on_published=interrupt
        )
    for table in warehouse.stored_tables():
        table.compact()
    assert (
        daily.run_daily_load(spark, source, warehouse.root, DAY_TWO).first().run_no == 2
    )
    for spec in (*daily.STAGING, daily.LOAD_RUNS):
        assert_same_rows(warehouse[spec].read(), loaded[spec].read())


def test_strict_options_raise_before_any_table_changes(
    spark, source, warehouse, loaded
):
    daily.run_daily_load(spark, source, warehouse.root, DAY_ONE)
    before = get_live_folders(warehouse)
    for options, error in [
        (LoadOptions(fail_on_invalid_rows=True), InvalidRowsError),
        (LoadOptions(fail_on_stored_sales=True), DuplicateKeyError),
        (LoadOptions(fail_on_orphans=True), OrphanKeyError),
    ]:
        with pytest.raises(error):
            daily.run_daily_load(spark, source, warehouse.root, DAY_TWO, options)
        assert get_live_folders(warehouse) == before

    daily.run_daily_load(spark, source, warehouse.root, DAY_TWO)
    for spec in (daily.LOAD_RUNS, schema.REJECTED_LEADS):
        assert_same_rows(warehouse[spec].read(), loaded[spec].read())


def test_source_checks_raise_in_strict_mode(spark, source):
    with pytest.raises(InvalidRowsError, match="missing"):
        validate_source_rows(spark, source, refuse_batch=True)
    with pytest.raises(OrphanKeyError):
        check_foreign_keys(spark, source, fail=True)


def test_null_text_option_fills_null_strings(spark, source, warehouse):
    daily.run_daily_load(
        spark, source, warehouse.root, DAY_ONE, LoadOptions(null_text="None")
    )
    lead = warehouse[schema.FCT_LEADS].read().where("lead_id = 3")
    assert_same_rows(
        lead.select("status_name", "time_to_call", "customer_id"),
        [("None", "NA", None)],
    )


def test_merge_sale_edits_is_idempotent(spark, warehouse):
    edits = make_source_df(
        spark, "raw_sales", [dict(zip(SALE_COLUMNS, row)) for row in SALES]
    )
    for _ in range(2):
        merge_sale_edits(warehouse, edits)
        assert_same_rows(
            warehouse[schema.FCT_SALES]
            .read()
            .select("sale_id", "date_of_contraction_id"),
            [(10, 20221220), (11, 20221228), (12, None), (13, None), (14, None)],
        )


def test_refresh_moves_edited_sale_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    def make_sales_df(day, month_by_sale_id):
        rows = [
            {
                "id": n,
                "date_of_reservation": december(1).replace(month=month),
                "unit_value": 5.0,
                "imported_on": day,
            }
            for n, month in month_by_sale_id.items()
        ]
        return make_source_df(spark, "raw_sales", rows)

    summary = warehouse[monthly_sales.MONTHLY_SALES]
    monthly_sales.refresh(warehouse, make_sales_df(DAY_ONE, {1: 9, 2: 10, 3: 11}))
    september_folders = summary.live_folders({"2022-09-01"})
    assert monthly_sales.refresh(warehouse, make_sales_df(DAY_TWO, {2: 11})) == {
        "2022-10-01",
        "2022-11-01",
    }
    monthly_sales.refresh(warehouse, make_sales_df(DAY_ONE, {2: 10}))
    assert_same_rows(
        summary.read(),
        [(date(2022, 9, 1), None, 1, 0, 5, 0), (date(2022, 11, 1), None, 2, 0, 10, 0)],
    )
    assert summary.live_folders({"2022-09-01"}) == september_folders
