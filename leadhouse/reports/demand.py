"""Demand reports: lead budgets and requested locations compared with actual sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.functions.amounts import positive_amount, integer_divide
from leadhouse.functions.leads import id_or_unknown
from leadhouse.operators.quantiles import value_distribution, percentile
from leadhouse.operators.shaping import complete_rows, union_all
from leadhouse.operators.versions import (
    current_leads,
    current_sales,
    prefilter_leads_by_sales,
)
from leadhouse.reports.funnel import leads_with_sales
from leadhouse.reports.sales import priced_sales
from leadhouse.scratch import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def impute_budgets(leads: DataFrame, min_samples: int = 5) -> DataFrame:
    """Impute missing lead budgets with the compound, area or overall median, in that order.

    `basis` records the source of each budget. A compound or area median requires at least `min_samples`
    known budgets. Even-sized groups use the lower median.
    """
    latest_leads = current_leads(leads, "compound_id", "area_id", "budget")
    budgets = materialize(
        latest_leads.withColumn("own", positive_amount("budget")).drop("budget")
    )
    group_cols = [
        F.col("compound_id").alias("compound"),
        F.col("area_id").alias("area"),
        F.lit(0).cast("bigint").alias("overall"),
    ]
    known_budgets = complete_rows(
        budgets.unpivot("own", group_cols, "basis", "group_id")
    )
    medians = materialize(
        value_distribution(known_budgets, ["basis", "group_id"], "own")
        .where((F.col("size") >= min_samples) | (F.col("basis") == "overall"))
        .groupBy("basis", "group_id")
        .agg(percentile(50).alias("median"))
    )

    def select_medians(basis: str) -> DataFrame:
        return medians.where(F.col("basis") == basis).selectExpr(
            f"group_id AS {basis}_id", f"median AS {basis}"
        )

    basis_priority = ("own", "compound", "area")
    return (
        budgets.join(select_medians("compound"), "compound_id", "left")
        .join(select_medians("area"), "area_id", "left")
        .select(
            "lead_id",
            F.coalesce(
                *basis_priority, select_medians("overall").select("overall").scalar()
            ).alias("budget"),
            F.coalesce(
                *[F.when(F.isnotnull(name), name) for name in basis_priority],
                F.lit("overall"),
            ).alias("basis"),
        )
    )


def budget_deciles(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate leads and their sales by budget decile. Equal budgets fall in the same decile."""
    budget = positive_amount("budget")
    budget_distribution = value_distribution(
        leads_with_sales(leads, sales, "budget"),
        [],
        budget,
        F.count_if(F.col("sale_count") > 0).alias("converted"),
        F.count_if(F.col("unit_value") > budget).alias("over_budget"),
        F.sum("unit_value").alias("unit_value"),
    )
    decile = 1 + integer_divide(10 * F.col("smaller"), F.col("size"))
    return budget_distribution.groupBy(decile.cast("int").alias("decile")).agg(
        F.sum("copies").alias("lead_count"),
        F.min("value").alias("min_budget"),
        F.max("value").alias("max_budget"),
        *[
            F.sum(name).alias(name)
            for name in ("converted", "over_budget", "unit_value")
        ],
    )


def budget_quantiles(
    leads: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate budget percentiles using one small, mergeable quantile sketch per area."""
    budgets = current_leads(leads, "area_id", "budget").withColumn(
        "budget", positive_amount("budget")
    )
    estimates = F.percentile_approx(
        "budget", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        complete_rows(budgets, "budget")
        .groupBy("area_id")
        .agg(F.count("*").alias("lead_count"), estimates.alias("budget"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("area_id", "lead_count", F.inline(F.arrays_zip("pct", "budget")))
        .select("area_id", "pct", "lead_count", "budget")
    )


def demand_vs_sales(
    leads: DataFrame, sales: DataFrame, compounds: DataFrame
) -> DataFrame:
    """Compare enquiries with sales for every compound in `leads`, `sales` or `compounds`."""
    combined = union_all(
        [
            current_leads(leads, "compound_id", "budget"),
            current_sales(sales, "unit_value", "compound_id"),
            compounds.select("compound_id"),
        ]
    )
    totals = combined.groupBy(id_or_unknown("compound_id")).agg(
        F.count("lead_id").alias("lead_count"),
        F.count("sale_id").alias("sale_count"),
        F.avg(positive_amount("budget")).alias("mean_budget"),
        F.avg(positive_amount("unit_value")).alias("mean_price"),
    )
    return totals.join(compounds, "compound_id", "left").select(
        "compound_id",
        F.col("name").alias("compound_name"),
        "lead_count",
        "sale_count",
        "mean_budget",
        "mean_price",
        F.try_divide("sale_count", "lead_count").alias("sales_per_lead"),
    )


def area_switches(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate sales by the lead's requested area and the purchased unit's area."""
    requested_areas = current_leads(
        prefilter_leads_by_sales(sales, leads), "area_id"
    ).withColumnRenamed("area_id", "asked_area_id")
    purchases = (
        priced_sales(sales, "lead_id", "area_id")
        .groupBy("lead_id", F.col("area_id").alias("bought_area_id"))
        .agg(F.count("*").alias("sale_count"), F.sum("unit_value").alias("unit_value"))
    )
    return (
        complete_rows(
            requested_areas.join(purchases, "lead_id"),
            "asked_area_id",
            "bought_area_id",
        )
        .groupBy("asked_area_id", "bought_area_id")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.count("*").alias("lead_count"),
            F.sum("unit_value").alias("unit_value"),
        )
        .withColumn(
            "share",
            F.col("sale_count")
            / F.sum("sale_count").over(Window.partitionBy("asked_area_id")),
        )
    )
