"""Batch load that holds early-arriving sales in a staging table until their lead is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.merge import filter_new_rows, semi_join, anti_join
from leadhouse.operators.shaping import union_all
from leadhouse.operators.versions import latest_sale_rows
from leadhouse.plans.facts import LEADS, SALES
from leadhouse.plans.quarantine import screen
from leadhouse.schema import RAW_SALE_DDL, TableSpec, by_id_range
from leadhouse.scratch import materialize, materialize_with_count
from leadhouse.session import run_in_parallel
from leadhouse.sources.warehouse import Warehouse

HELD_SALES = TableSpec(
    "staging", "held_sales", f"{RAW_SALE_DDL}, arrived_batch int", ("id",)
)
SALE_RELEASES = TableSpec(
    "audit",
    "sale_releases",
    "sale_id bigint, arrived_batch int, loaded_batch int",
    ("sale_id",),
    slicing=by_id_range("sale_id"),
)


def load_batch(
    warehouse: Warehouse, leads: DataFrame, sales: DataFrame, batch_no: int
) -> None:
    """Upsert a batch's leads, then append the new and held sales whose lead exists, and hold the rest.

    Watermarks are not used. Held sales are updated to their latest version, while loaded sales never change.
    The held sales table is written last, so an interrupted batch can be completed by rerunning it.
    """
    lead_table = warehouse[LEADS.facts]
    sale_table = warehouse[SALES.facts]
    held_table = warehouse[HELD_SALES]
    batch_id = f"batch-{batch_no}"

    def upsert_leads() -> None:
        accepted = screen(leads, LEADS.rules, warehouse[LEADS.quarantine], batch_id)
        lead_table.upsert(materialize(LEADS.prepare(accepted, None)))

    def find_pending_sales() -> DataFrame:
        accepted = screen(sales, SALES.rules, warehouse[SALES.quarantine], batch_id)
        latest = latest_sale_rows(
            accepted.unionByName(held_table.read().drop("arrived_batch"))
        )
        with_arrival_batch = latest.join(
            held_table.read().select("id", "arrived_batch"), "id", "left"
        ).fillna(batch_no, "arrived_batch")
        stored_ids = sale_table.read_near(
            latest.selectExpr("id AS sale_id")
        ).selectExpr("sale_id AS id")
        return materialize(filter_new_rows(with_arrival_batch, stored_ids, ["id"]))

    _, pending = run_in_parallel(warehouse.spark, upsert_leads, find_pending_sales)
    matched_leads = semi_join(
        lead_table.read_near(pending), pending.select("lead_id").distinct(), ["lead_id"]
    )
    released, release_count = materialize_with_count(
        semi_join(pending, matched_leads, ["lead_id"])
    )
    if release_count:
        releases = released.select(
            F.col("id").alias("sale_id"),
            "arrived_batch",
            F.lit(batch_no).alias("loaded_batch"),
        )
        warehouse[SALE_RELEASES].append(releases, batch_id)
        sale_table.append(SALES.prepare(released, None))
    held_table.replace(anti_join(pending, released, ["id"]))


def stored_and_held_sales(warehouse: Warehouse) -> DataFrame:
    """Return all sales as facts, with `arrived_batch` and `loaded_batch` (null for held sales)."""
    held = warehouse[HELD_SALES].read()
    return union_all(
        [
            warehouse[SALES.facts]
            .read()
            .join(warehouse[SALE_RELEASES].read(), "sale_id"),
            SALES.prepare(held, None).join(
                held.selectExpr("id AS sale_id", "arrived_batch"), "sale_id"
            ),
        ]
    )
