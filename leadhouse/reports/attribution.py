"""Attribute sales value to the campaigns that a customer responded to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import sum_or_zero
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.ordered import (
    OrderedGroups,
    forward_fill,
    backward_fill,
    running_sum,
)
from leadhouse.operators.shaping import complete_rows, union_all
from leadhouse.operators.versions import current_leads
from leadhouse.reports.sales import priced_sales
from leadhouse.scratch import materialize

# Event types, ordered to break timestamp ties so that both bounds of an attribution window are inclusive.
WINDOW_OPENS, TOUCH, WINDOW_CLOSES = range(3)

# Shares are added when a window opens and subtracted when it closes. Use decimals so they cancel exactly.
SHARE_TYPE = "decimal(28,18)"


def _order_events_by_customer(events: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(events, ["customer_id"], ["at", "kind", "event_id"])


def _build_attribution_events(
    leads: DataFrame, sales: DataFrame, window_days: int
) -> DataFrame:
    """Build each customer's touch events and the open and close events of each sale's attribution window."""
    customer_leads = materialize(
        complete_rows(
            current_leads(leads, "customer_id", "campaign", "created_at"), "customer_id"
        )
    )
    touches = customer_leads.where(
        "campaign != '' AND created_at IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "created_at AS at",
        f"{TOUCH} AS kind",
        "lead_id AS event_id",
        "campaign",
    )
    reserved_sales = complete_rows(
        priced_sales(sales, "lead_id", "date_of_reservation"), "date_of_reservation"
    )
    bounds_expr = (
        f"stack(2, {WINDOW_OPENS}, date_of_reservation - INTERVAL {window_days} DAYS, "
        f"{WINDOW_CLOSES}, date_of_reservation) AS (kind, at)"
    )
    window_events = lookup_join(
        reserved_sales,
        customer_leads.select("lead_id", "customer_id"),
        "lead_id",
        how="inner",
    ).selectExpr("customer_id", "sale_id AS event_id", "unit_value", bounds_expr)
    return union_all([touches, window_events])


def _compute_window_credits(window_events: DataFrame) -> DataFrame:
    """Assign credit to the open and close events of each window that contains at least one touch.

    The open event carries the first-touch `campaign`, `opened` = 1 and the per-touch `share` of the sale
    value. The close event carries the last-touch `campaign`, with `opened` and `share` negated.
    """
    is_window_start = F.col("kind") == WINDOW_OPENS
    cumulative_touches = F.col("touches_so_far")
    touch_counts = window_events.groupBy("event_id").agg(
        (F.max(cumulative_touches) - F.min(cumulative_touches)).alias("touches")
    )
    share = F.try_divide(F.col("unit_value").cast(SHARE_TYPE), "touches").cast(
        SHARE_TYPE
    )
    return window_events.join(
        touch_counts.where("touches > 0"), "event_id"
    ).withColumns(
        {
            "campaign": F.when(is_window_start, F.col("later_campaign")).otherwise(
                F.col("earlier_campaign")
            ),
            "opened": F.when(is_window_start, 1).otherwise(-1),
            "share": F.when(is_window_start, share).otherwise(-share),
        }
    )


def campaign_attribution(
    leads: DataFrame, sales: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compute each campaign's first-touch and last-touch sales and value, and its linear attribution value.

    A sale's touches are its customer's campaign leads in the `window_days` up to the reservation. Large
    accounts have many sales and touches, so two scans of each customer's events replace a many-to-many
    join. The first counts the touches in each window, and the second sums the shares of the windows that
    are open at each touch.
    """
    kind = F.col("kind")
    scanned_events = materialize(
        _order_events_by_customer(_build_attribution_events(leads, sales, window_days))
        .with_scans(
            touches_so_far=running_sum((kind == TOUCH).cast("int")),
            earlier_campaign=forward_fill("campaign"),
            later_campaign=backward_fill("campaign"),
        )
        .rows
    )
    events = union_all(
        [
            scanned_events.where(kind == TOUCH),
            _compute_window_credits(scanned_events.where(kind != TOUCH)),
        ]
    ).select(
        "customer_id",
        "at",
        "kind",
        "event_id",
        "campaign",
        "unit_value",
        "opened",
        "share",
    )
    credited = _order_events_by_customer(events).with_scans(
        open_windows=running_sum("opened"), earned=running_sum("share")
    )

    def value_for_kind(event_kind: int, column: str) -> Column:
        return F.when(kind == event_kind, F.col(column))

    return (
        credited.rows.where((kind != TOUCH) | (F.col("open_windows") > 0))
        .groupBy("campaign")
        .agg(
            F.count_if(kind == WINDOW_OPENS).alias("first_sales"),
            sum_or_zero(value_for_kind(WINDOW_OPENS, "unit_value")).alias(
                "first_value"
            ),
            F.count_if(kind == WINDOW_CLOSES).alias("last_sales"),
            sum_or_zero(value_for_kind(WINDOW_CLOSES, "unit_value")).alias(
                "last_value"
            ),
            F.sum(value_for_kind(TOUCH, "earned")).cast("double").alias("linear_value"),
        )
    )
