"""Merge the late-arriving sales, signed contracts and corrections that the append-only load misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import to_int_amount
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.versions import latest_sale_rows
from leadhouse.plans.cleaning import SALE_AMOUNTS, clean_sales, to_sale_facts
from leadhouse.schema import FCT_SALES
from leadhouse.scratch import materialize
from leadhouse.sources.warehouse import Warehouse


def merge_sale_edits(warehouse: Warehouse, sales: DataFrame) -> None:
    """Upsert the most recently imported row of each sale in the batch, regardless of reservation date.

    A numeric value that does not fit its column type is stored as 0 instead of causing the edit to be rejected.
    The merge is idempotent.
    """
    latest = latest_sale_rows(complete_rows(sales, "lead_id"))
    safe_casts = {name: to_int_amount(name) for name in SALE_AMOUNTS}
    safe_casts["years_of_payment"] = F.col("years_of_payment").try_cast("decimal(4,1)")
    warehouse[FCT_SALES].upsert(
        materialize(to_sale_facts(clean_sales(latest.withColumns(safe_casts))))
    )
