"""Erase personal data (PII) for long-inactive customers with no purchases."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.functions.call_time import UNKNOWN
from leadhouse.operators.merge import semi_join, anti_join
from leadhouse.operators.shaping import complete_rows, union_all
from leadhouse.plans.dimensions import member_staging_spec
from leadhouse.scratch import materialize, materialize_with_count
from leadhouse.session import run_in_parallel
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.tables import Table
from leadhouse.sources.warehouse import Warehouse

_ERASED_CUSTOMER_DETAILS = dict.fromkeys(
    ("name", "address", "phone_number"), "CAST(NULL AS string)"
)
# Unclassified call times retain the free-text input, which may contain a phone number or email address.
HAS_FREE_TEXT = f"startswith(time_to_call, '{UNKNOWN} - ')"
_ERASED_FREE_TEXT = {"time_to_call": f"if({HAS_FREE_TEXT}, '{UNKNOWN}', time_to_call)"}

# Tables that contain PII, with the SQL expression that redacts each affected column.
ERASED_VALUES = {
    schema.DIM_CUSTOMER: _ERASED_CUSTOMER_DETAILS,
    member_staging_spec(schema.DIM_CUSTOMER): _ERASED_CUSTOMER_DETAILS,
    schema.FCT_LEADS: _ERASED_FREE_TEXT,
    schema.STG_LEADS: _ERASED_FREE_TEXT,
}


def dormant_customers(
    warehouse: Warehouse, source: Dataset, cutoff_date: date
) -> DataFrame:
    """Return ids of stored customers with no source rows imported since `cutoff_date` and no sales on their leads."""
    recent_dfs = [
        df.where(F.col("imported_on") >= F.lit(cutoff_date))
        for df in (source.customers, source.leads)
    ]
    sold_leads = semi_join(
        source.leads,
        complete_rows(source.sales.selectExpr("lead_id AS id")).distinct(),
        ["id"],
    )
    active_ids = union_all(
        df.select("customer_id") for df in (*recent_dfs, sold_leads)
    ).distinct()
    stored_ids = warehouse[schema.DIM_CUSTOMER].read().select("customer_id")
    return materialize(anti_join(stored_ids, active_ids, ["customer_id"]))


def _erase_from_table(
    table: Table, customers: DataFrame, values: Mapping[str, str]
) -> None:
    unredacted = table.read().where(
        " OR ".join(f"NOT ({name} <=> {value})" for name, value in values.items())
    )
    redacted = semi_join(unredacted, customers, ["customer_id"]).withColumns(
        {name: F.expr(value) for name, value in values.items()}
    )
    changes, change_count = materialize_with_count(redacted)
    if change_count:
        table.upsert(changes)


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> list[str]:
    """Erase the given customers' PII from the dimension, lead facts and their staging tables without deleting rows.

    Superseded files still contain the PII. Those written by this `Warehouse` instance are deleted. Paths to the
    rest are returned, and erasure is complete only once a retention job has expired them. Source rows, including
    quarantined rows and those held in streaming state, are not modified.
    """
    tasks = (
        partial(_erase_from_table, warehouse[spec], customers, values)
        for spec, values in ERASED_VALUES.items()
    )
    run_in_parallel(warehouse.spark, *tasks)
    return [
        path
        for spec in ERASED_VALUES
        for path in warehouse.discard_own_superseded(warehouse[spec])
    ]
