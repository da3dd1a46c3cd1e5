"""Lead matching: repeat enquiries, buyer-seller matches and compound co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import ceil_percent, positive_amount, integer_divide
from leadhouse.functions.leads import is_open, is_set
from leadhouse.operators.ordered import (
    OrderedGroups,
    forward_fill,
    backward_fill,
    lag_row,
    running_sum,
)
from leadhouse.operators.pairs import co_occurrence
from leadhouse.operators.shaping import complete_rows, union_all
from leadhouse.operators.versions import current_leads
from leadhouse.scratch import materialize

MARKET_KEYS = ("area_id", "commercial")
# Event types for the sweep over a market's prices. Their tie-break order makes a seller's range inclusive at both ends.
RANGE_START, BUYERS, ASKING_PRICE, RANGE_END = range(4)


def compound_enquiries(leads: DataFrame, *columns: str) -> DataFrame:
    """Return the current leads with a non-null customer, compound and creation time."""
    required_columns = ("customer_id", "compound_id", "created_at")
    return complete_rows(
        current_leads(leads, *required_columns, *columns), *required_columns
    )


def find_repeat_enquiries(leads: DataFrame, within_days: int = 30) -> DataFrame:
    """Return leads created within `within_days` of the customer's previous enquiry about the same compound.

    `first_lead_id` is the first enquiry in the chain, into which the others could be merged.
    """
    enquiries = compound_enquiries(leads, "user_id", "merged")
    is_repeat = F.expr(
        f"(created_at <= before.created_at + INTERVAL {within_days} DAYS) IS TRUE"
    )
    chained = (
        OrderedGroups.of(
            enquiries, ["customer_id", "compound_id"], ["created_at", "lead_id"]
        )
        .with_scans(before=lag_row("lead_id", "created_at"))
        .with_scans(
            first=forward_fill(F.when(~is_repeat, F.struct("lead_id", "user_id")))
        )
    )
    return chained.rows.where(is_repeat).select(
        "lead_id",
        F.col("before.lead_id").alias("previous_lead_id"),
        F.col("first.lead_id").alias("first_lead_id"),
        F.expr("(user_id != first.user_id) IS TRUE").alias("other_agent"),
        is_set("merged").alias("is_merged"),
    )


def _price_range(tolerance_percent: int) -> tuple[Column, Column]:
    """Return the lowest and highest integer prices within `tolerance_percent` of `budget`."""
    budget = F.col("budget").cast("bigint")
    return ceil_percent(budget, 100 - tolerance_percent), integer_divide(
        budget * (100 + tolerance_percent), 100
    )


def _price_points(leads: DataFrame, min_price: Column, max_price: Column) -> DataFrame:
    """Build the sweep events: one per market and price for open buyers, and three for each open seller."""
    open_leads = current_leads(
        leads, *MARKET_KEYS, "budget", "buyer", "seller", "status_name"
    ).where(is_open())
    priced = open_leads.withColumn(
        "budget", positive_amount("budget").cast("bigint")
    ).fillna(False)
    eligible_leads = materialize(
        complete_rows(priced.where("buyer OR seller"), "area_id", "budget").drop(
            "status_name"
        )
    )
    buyers = (
        eligible_leads.where("NOT seller")
        .groupBy(*MARKET_KEYS, F.col("budget").alias("price"))
        .agg(F.count("*").alias("buyers"), F.min("lead_id").alias("buyer_id"))
        .withColumn("kind", F.lit(BUYERS))
    )
    seller_events = [
        F.struct(F.lit(kind).alias("kind"), price.alias("price"))
        for kind, price in (
            (RANGE_START, min_price),
            (ASKING_PRICE, F.col("budget")),
            (RANGE_END, max_price),
        )
    ]
    sellers = eligible_leads.where("seller").select(
        *MARKET_KEYS, "lead_id", "budget", F.inline(F.array(*seller_events))
    )
    return union_all([buyers, sellers])


def match_buyers_to_sellers(leads: DataFrame, tolerance_percent: int = 10) -> DataFrame:
    """For each open seller, count the open buyers in its market and price range, and find the closest by price.

    A market is an area's residential or commercial segment. A sweep over events sorted by price avoids
    joining buyers to sellers: the match count is the difference of two running totals, and the closest
    buyer is the one immediately below or above the asking price.
    """
    kind, budget = F.col("kind"), F.col("budget")
    min_price, max_price = _price_range(tolerance_percent)
    offer = F.when(kind == BUYERS, F.struct("price", "buyer_id"))
    events = OrderedGroups.of(
        _price_points(leads, min_price, max_price),
        MARKET_KEYS,
        ["price", "kind", "lead_id"],
    ).with_scans(
        passed=running_sum("buyers"),
        below=forward_fill(offer),
        above=backward_fill(offer),
    )
    # Structs compare field by field, so the minimum is the nearest offer, with ties broken by lowest buyer id.
    candidate_offers = [
        F.when(
            (kind == ASKING_PRICE) & neighbour["price"].between(min_price, max_price),
            F.struct(
                F.abs(neighbour["price"] - budget),
                neighbour["buyer_id"].alias("id"),
                neighbour["price"].alias("price"),
            ),
        )
        for neighbour in (F.col("below"), F.col("above"))
    ]
    return (
        events.rows.where(kind != BUYERS)
        .groupBy(F.col("lead_id").alias("seller_lead_id"))
        .agg(
            (F.max("passed") - F.min("passed")).alias("match_count"),
            F.min(F.least(*candidate_offers)).alias("best"),
        )
        .selectExpr(
            "seller_lead_id",
            "match_count",
            "best.id AS best_buyer_lead_id",
            "int(best.price) AS best_budget",
        )
    )


def compound_co_interest(leads: DataFrame) -> DataFrame:
    """Return Jaccard similarity and lift for compound pairs that at least two customers ever enquired about."""
    interests = complete_rows(
        leads.selectExpr("customer_id AS basket", "compound_id AS item")
    )
    return co_occurrence(interests).selectExpr(
        "low AS compound_a",
        "high AS compound_b",
        "shared AS shared_customers",
        "shared / (low_baskets + high_baskets - shared) AS jaccard",
        "double(shared) * all_baskets / (double(low_baskets) * high_baskets) AS lift",
    )
