"""Named query entry points that run each report against a source data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadhouse.reports import (
    attribution,
    call_windows,
    calls,
    customers,
    demand,
    finance,
    funnel,
    sales,
)
from leadhouse.scratch import publish, new_scratch_dir
from leadhouse.sources.dataset import REPORT_DATE, Dataset


def sales_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales with lead, agent, compound, area and developer details, partitioned by reservation month."""
    source = Dataset(spark, data_dir)
    compound_dim = sales.compound_details(
        source.compounds, source.areas, source.developers
    )
    enriched_sales = sales.sales_star(
        source.sales, source.leads, source.agents, compound_dim
    )
    return publish(
        enriched_sales,
        output_dir or new_scratch_dir(spark, "sales-star"),
        partition_by="reservation_month",
    )


def sales_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by compound, area and region, with a grand total."""
    source = Dataset(spark, data_dir)
    return sales.rollup_by_place(source.sales, source.areas)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by every combination of quarter, property type and category."""
    return sales.sales_cube(Dataset(spark, data_dir).sales)


def developer_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each developer's quarterly market share and rank by sales value."""
    source = Dataset(spark, data_dir)
    return sales.developer_market_share(
        source.sales, source.compounds, source.developers
    )


def top_compounds_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three compounds by sales value per area and year."""
    source = Dataset(spark, data_dir)
    return sales.top_compounds_per_area(source.sales, source.compounds)


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily reservation series with rolling 7-day, year-to-date and prior-year values."""
    return sales.daily_series(Dataset(spark, data_dir).sales)


def unsigned_reservation_ageing(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate unsigned reservations by department and age band."""
    source = Dataset(spark, data_dir)
    return finance.unsigned_ageing(source.sales, source.leads, source.agents, as_of)


def income_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual with expected income on signed sales, by contract month and developer."""
    source = Dataset(spark, data_dir)
    return finance.income_realisation(source.sales, source.compounds)


def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the instalments due each month on signed sales."""
    return finance.payment_schedule(Dataset(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sale price outliers within each area and property type."""
    return finance.price_outliers(Dataset(spark, data_dir).sales)


def lead_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly enquiry-to-contract funnel for each lead source."""
    source = Dataset(spark, data_dir)
    return funnel.funnel_by_source(source.leads, source.sales)


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by sales value within each department and lead creation quarter."""
    source = Dataset(spark, data_dir)
    return funnel.agent_leaderboard(source.leads, source.sales, source.agents)


def cohort_conversion(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each monthly lead cohort's cumulative conversion rate over its first year."""
    source = Dataset(spark, data_dir)
    return funnel.cohort_conversion(source.leads, source.sales, as_of)


def sales_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the days from enquiry to reservation and from reservation to contract."""
    source = Dataset(spark, data_dir)
    return funnel.sales_cycle(source.leads, source.sales)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sales value to campaigns using first-touch, last-touch and linear models."""
    source = Dataset(spark, data_dir)
    return attribution.campaign_attribution(source.leads, source.sales)


def impute_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's budget, using median imputation for missing values."""
    return demand.impute_budgets(Dataset(spark, data_dir).leads)


def budget_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lead budgets with actual purchases, by budget decile."""
    source = Dataset(spark, data_dir)
    return demand.budget_deciles(source.leads, source.sales)


def approx_budget_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lead budget percentiles per area."""
    return demand.budget_quantiles(Dataset(spark, data_dir).leads)


def demand_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare enquiries with sales for every compound."""
    source = Dataset(spark, data_dir)
    return demand.demand_vs_sales(source.leads, source.sales, source.compounds)


def area_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the lead's requested area and the purchased unit's area."""
    source = Dataset(spark, data_dir)
    return demand.area_switches(source.leads, source.sales)


def call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each agent's call queue, with one open lead per customer who has not opted out."""
    source = Dataset(spark, data_dir)
    return calls.call_list(source.leads, source.sales)


def call_time_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads and conversions by preferred call time and whether the last contact fell within it."""
    source = Dataset(spark, data_dir)
    return calls.call_time_adherence(source.leads, source.sales)


def unclassified_call_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common call-time phrases that the parsing rules cannot classify."""
    return calls.unclassified_phrases(Dataset(spark, data_dir).leads)


def lead_arrival_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new leads by contact method, hour and weekday."""
    return calls.arrival_heatmap(Dataset(spark, data_dir).leads)


def do_not_call_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise contacts made after a customer's do-not-call request."""
    return calls.do_not_call_breaches(Dataset(spark, data_dir).leads)


def parse_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lead's preferred call time into hours and weekdays for a dialler."""
    return call_windows.lead_call_windows(Dataset(spark, data_dir).leads)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise enquiries, purchases and do-not-call status, with one row per customer."""
    source = Dataset(spark, data_dir)
    return customers.customer_summary(source.customers, source.leads, source.sales)


def approx_customer_reach(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Publish HyperLogLog sketches and use them to estimate distinct customers by month and source."""
    sketches = customers.reach_sketches(Dataset(spark, data_dir).leads)
    return customers.customer_reach(
        publish(sketches, sketch_dir or new_scratch_dir(spark, "reach-sketches"))
    )
