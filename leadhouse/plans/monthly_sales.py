"""Monthly sales summary, refreshed incrementally by month partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import amount_or_zero
from leadhouse.functions.dates import truncate_to_month
from leadhouse.operators.merge import semi_join
from leadhouse.operators.versions import latest_sale_rows
from leadhouse.schema import RAW_SALE_DDL, TableSpec, by_month
from leadhouse.scratch import materialize
from leadhouse.sources.warehouse import Warehouse

MONTHLY_SALES = TableSpec(
    "warehouse",
    "monthly_sales",
    """reservation_month date, compound_id bigint, sale_count bigint, signed_count bigint, unit_value bigint,
    actual_value bigint""",
    key=("reservation_month", "compound_id"),
    slicing=by_month("reservation_month"),
)
# The latest source row for each sale, from which the summary is aggregated.
SUMMARISED_SALES = TableSpec(
    "staging", "summarised_sales", RAW_SALE_DDL, slicing=by_month("date_of_reservation")
)


def aggregate_monthly_sales(latest_sales: DataFrame) -> DataFrame:
    """Aggregate sale counts and amounts by reservation month and compound."""
    return latest_sales.groupBy(
        truncate_to_month("date_of_reservation").alias("reservation_month"),
        "compound_id",
    ).agg(
        F.count("*").alias("sale_count"),
        F.count("date_of_contraction").alias("signed_count"),
        F.sum(amount_or_zero("unit_value")).alias("unit_value"),
        F.sum(amount_or_zero("actual_value")).alias("actual_value"),
    )


def refresh(warehouse: Warehouse, sales: DataFrame) -> set[str]:
    """Merge a batch of source rows into the summary, and return the rewritten month partitions.

    Both the current and the previous month of each sale in the batch are rewritten. Batches may arrive out of
    order or be replayed. The summary is written before the sales, so a retry after a failure between the two
    writes still finds the previous months.
    """
    staging_table = warehouse[SUMMARISED_SALES]
    batch = materialize(latest_sale_rows(sales))
    affected_months = staging_table.slices_of(
        batch.unionByName(semi_join(staging_table.read(), batch, ["id"]))
    )
    latest_sales = materialize(
        latest_sale_rows(staging_table.read(affected_months).unionByName(batch))
    )
    warehouse[MONTHLY_SALES].replace(
        aggregate_monthly_sales(latest_sales), affected_months
    )
    staging_table.replace(latest_sales, affected_months)
    return set(affected_months)
