"""Dimension loads: placeholders, and what a repeated or empty batch leaves behind."""

from leadhouse import schema
from leadhouse.plans import dimensions
from leadhouse.sources.dataset import Dataset
from tests.building import make_source_df, write_source
from tests.comparing import assert_same_rows


def test_a_real_customer_replaces_a_placeholder_and_never_the_reverse(spark, warehouse):
    def load(batch, customers, enquiring):
        leads = make_source_df(
            spark,
            "raw_leads",
            [{"customer_id": customer_id} for customer_id in enquiring],
        )
        dimensions.load_customers(
            warehouse, make_source_df(spark, "raw_customers", customers), leads, batch
        )
        return dimensions.read_members(warehouse, schema.DIM_CUSTOMER).select(
            "customer_id", "name", "placeholder"
        )

    first = load(
        "first", [{"customer_id": 1}, {"name": "no id"}], enquiring=[1, 2, None]
    )
    assert_same_rows(first, [(1, None, False), (2, None, True)])
    second = load("second", [{"customer_id": 2, "name": "arrived"}], enquiring=[1, 3])
    assert_same_rows(second, [(1, None, False), (2, "arrived", False), (3, None, True)])
    rejected = (
        warehouse[schema.REJECTED_CUSTOMERS].read().select("batch", "reason", "name")
    )
    assert_same_rows(rejected, [("first", "customer_id missing", "no id")])


def test_loading_the_lookup_lists_again_changes_nothing(spark, warehouse, tmp_path):
    compounds = [{"compound_id": 1, "name": "Oaks", "area_id": 9}]
    folder = write_source(
        tmp_path / "source", compounds=compounds, raw_sales=[{"compound_id": 2}]
    )
    for _ in range(2):
        dimensions.load_lookups(warehouse, Dataset(spark, folder))
        assert_same_rows(
            dimensions.read_members(warehouse, schema.DIM_COMPOUND),
            [
                (0, "Unknown", None, None, True),
                (1, "Oaks", 9, None, False),
                (2, "Unknown", None, None, True),
            ],
        )
        assert_same_rows(
            warehouse[schema.DIM_AREA].read(),
            [(0, "Unknown", None), (9, "Unknown", None)],
        )


def test_a_type_takes_the_label_of_its_lowest_sale_and_an_empty_batch_is_skipped(
    spark, warehouse
):
    labels = [
        (None, 1, "Attic"),
        (5, 1, None),
        (6, 1, "Villa"),
        (7, 1, "Flat"),
        (8, 2, None),
    ]
    sales = [
        dict(zip(("id", "property_type_id", "property_type"), label))
        for label in labels
    ]
    for batch in (sales, sales, []):
        dimensions.load_property_types(
            warehouse, make_source_df(spark, "raw_sales", batch)
        )
        for spec in (schema.STG_PROPERTY_TYPE, schema.DIM_PROPERTY_TYPE):
            assert_same_rows(warehouse[spec].read(), [(1, "Villa")])
