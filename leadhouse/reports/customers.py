"""Customer reports: enquiry and purchase summaries, and reach by lead source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.dates import truncate_to_month
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.versions import current_customers
from leadhouse.reports.funnel import leads_with_sales

# HyperLogLog sketches of 2**14 registers: at most 16 KB each, with a standard error of 0.8 percent.
SKETCH_BITS = 14


def customer_summary(
    customers: DataFrame, leads: DataFrame, sales: DataFrame
) -> DataFrame:
    """Summarise enquiries, purchases and do-not-call status for each customer in `customers` or `leads`."""
    lead_sales = leads_with_sales(
        leads, sales, "customer_id", "compound_id", "do_not_call", "created_at"
    )
    activity = (
        complete_rows(lead_sales, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("lead_count"),
            F.count_distinct("compound_id").alias("compound_count"),
            F.min("created_at").alias("first_enquiry"),
            F.max("created_at").alias("last_enquiry"),
            F.bool_or("do_not_call").alias("do_not_call"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("unit_value").alias("unit_value"),
            F.max("last_reservation").alias("last_reservation"),
        )
    )
    return (
        current_customers(customers, "name", "customer_type")
        .join(activity, "customer_id", "full")
        .fillna(
            {
                "lead_count": 0,
                "compound_count": 0,
                "do_not_call": False,
                "sale_count": 0,
                "unit_value": 0,
            }
        )
    )


def reach_sketches(leads: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs per lead creation month and source."""
    return (
        complete_rows(leads, "customer_id", "created_at")
        .groupBy(truncate_to_month("created_at").alias("created_month"), "lead_source")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by month and source, by each separately, and overall."""
    grain = F.get(
        F.lit(["month_source", "month", "source", "total"]), F.grouping_id().cast("int")
    )
    estimates = sketches.cube("created_month", "lead_source").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )
    return estimates.select(
        "grain", "created_month", "lead_source", "row_count", "customer_estimate"
    )
