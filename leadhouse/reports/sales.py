"""Sales reports by location, period and developer. All reports take source tables as input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.functions.amounts import amount_or_zero, positive_amount, sum_or_zero
from leadhouse.functions.dates import (
    month_number,
    truncate_to_month,
    truncate_to_quarter,
)
from leadhouse.functions.leads import has_reservation_date
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.shaping import complete_rows, union_all
from leadhouse.operators.versions import (
    current_leads,
    current_sales,
    prefilter_leads_by_sales,
)
from leadhouse.scratch import materialize

YOY_OFFSET_DAYS = 364


def priced_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Return current sales with the given columns and `unit_value`, defaulted to 0 for aggregation."""
    return current_sales(sales, *columns, "unit_value").withColumn(
        "unit_value", amount_or_zero("unit_value")
    )


def _dated_sales(sales: DataFrame, *columns: str) -> DataFrame:
    return priced_sales(sales, "date_of_reservation", *columns).where(
        has_reservation_date()
    )


def _count_and_value_aggs() -> list[Column]:
    return [F.count("*").alias("sale_count"), F.sum("unit_value").alias("unit_value")]


def compound_details(
    compounds: DataFrame, areas: DataFrame, developers: DataFrame
) -> DataFrame:
    """Enrich each compound with its area, region and developer names."""
    return (
        compounds.withColumnRenamed("name", "compound_name")
        .join(areas.withColumnRenamed("location", "area_name"), "area_id", "left")
        .join(
            developers.withColumnRenamed("name", "developer_name"),
            "developer_id",
            "left",
        )
    )


def sales_star(
    sales: DataFrame, leads: DataFrame, agents: DataFrame, compound_dim: DataFrame
) -> DataFrame:
    """Return one denormalised row per sale. `compound_dim` is the output of `compound_details`."""
    sales_fact = priced_sales(sales, "lead_id", "date_of_reservation", "compound_id")
    lead_dim = current_leads(
        prefilter_leads_by_sales(sales, leads), "user_id", "customer_id", "lead_source"
    )
    return (
        lookup_join(sales_fact, lead_dim, "lead_id")
        .join(agents.withColumnRenamed("name", "agent_name"), "user_id", "left")
        .join(compound_dim, "compound_id", "left")
        .select(
            "sale_id",
            "lead_id",
            truncate_to_month("date_of_reservation").alias("reservation_month"),
            "unit_value",
            "customer_id",
            "lead_source",
            "agent_name",
            "department",
            "compound_name",
            "area_name",
            "region",
            "developer_name",
        )
    )


def rollup_by_place(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up sales by compound, area and region, with a grand total.

    `place_level` distinguishes subtotal rows from rows whose grouping keys are null in the data.
    """
    compound_totals = (
        priced_sales(
            sales, "date_of_contraction", "actual_value", "area_id", "compound_id"
        )
        .groupBy("area_id", "compound_id")
        .agg(
            *_count_and_value_aggs(),
            F.count("date_of_contraction").alias("signed_count"),
            F.sum(amount_or_zero("actual_value")).alias("actual_value"),
        )
        .join(areas.select("area_id", "region"), "area_id", "left")
    )
    dimensions = ("region", "area_id", "compound_id")
    measures = ("sale_count", "signed_count", "unit_value", "actual_value")
    level = F.get(
        F.lit(["compound", "area", "region", "total"]), F.bit_count(F.grouping_id())
    )
    totals = compound_totals.rollup(*dimensions).agg(
        level.alias("place_level"), *[F.sum(name).alias(name) for name in measures]
    )
    return totals.select("place_level", *dimensions, *measures)


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales by every combination of quarter, property type and category.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions: quarter (4), property type (2)
    and category (1).
    """
    sales_fact = priced_sales(
        sales, "lead_id", "date_of_reservation", "property_type_id", "sale_category"
    )
    dimensions = ("reservation_quarter", "property_type_id", "sale_category")
    cube = (
        sales_fact.withColumn(
            "reservation_quarter", truncate_to_quarter("date_of_reservation")
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *_count_and_value_aggs(),
            F.count_distinct("lead_id").alias("lead_count"),
            F.avg(positive_amount("unit_value")).alias("mean_price"),
        )
    )
    return cube.select(
        "rolled_up", *dimensions, "sale_count", "lead_count", "unit_value", "mean_price"
    )


def developer_market_share(
    sales: DataFrame, compounds: DataFrame, developers: DataFrame
) -> DataFrame:
    """Compute each developer's quarterly share and rank by reserved value, plus its previous-quarter share."""
    totals = (
        _dated_sales(sales, "compound_id")
        .join(compounds.select("compound_id", "developer_id"), "compound_id", "left")
        .groupBy(
            truncate_to_quarter("date_of_reservation").alias("reservation_quarter"),
            "developer_id",
        )
        .agg(*_count_and_value_aggs())
    )
    quarter_window = Window.partitionBy("reservation_quarter")
    previous_quarter_window = (
        Window.partitionBy("developer_id")
        .orderBy(month_number("reservation_quarter"))
        .rangeBetween(-3, -3)
    )
    return (
        totals.join(developers, "developer_id", "left")
        .select(
            "reservation_quarter",
            "developer_id",
            F.col("name").alias("developer_name"),
            "sale_count",
            "unit_value",
            F.try_divide("unit_value", F.sum("unit_value").over(quarter_window)).alias(
                "share"
            ),
            F.rank()
            .over(quarter_window.orderBy(F.desc("unit_value")))
            .alias("value_rank"),
        )
        .withColumn("previous_share", F.first("share").over(previous_quarter_window))
    )


def top_compounds_per_area(
    sales: DataFrame, compounds: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` compounds by reserved value per year and area, using the area from `compounds`."""
    totals = (
        _dated_sales(sales, "compound_id")
        .groupBy(F.year("date_of_reservation").alias("reservation_year"), "compound_id")
        .agg(*_count_and_value_aggs())
        .join(complete_rows(compounds, "area_id"), "compound_id")
    )
    rank_window = Window.partitionBy("reservation_year", "area_id").orderBy(
        F.desc("unit_value"), "compound_id"
    )
    return totals.select(
        "reservation_year",
        "area_id",
        F.row_number().over(rank_window).alias("place"),
        "compound_id",
        F.col("name").alias("compound_name"),
        "sale_count",
        "unit_value",
    ).where(F.col("place") <= top_n)


def daily_series(sales: DataFrame) -> DataFrame:
    """Build a gap-filled daily reservation series with rolling 7-day, year-to-date and prior-year values."""
    daily_totals = materialize(
        _dated_sales(sales)
        .groupBy(F.to_date("date_of_reservation").alias("day"))
        .agg(*_count_and_value_aggs())
    )
    date_spine = daily_totals.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    ).select(
        "first_day",
        F.explode(F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))).alias(
            "counts_on"
        ),
    )
    # Replicate each day's totals at lags 0-6 for the rolling sum and at YOY_OFFSET_DAYS for the prior-year value.
    lags = F.explode(F.lit([*range(7), YOY_OFFSET_DAYS]))
    lagged_totals = daily_totals.withColumn("lag", lags).withColumn(
        "counts_on", F.unix_date("day") + F.col("lag")
    )

    def sum_over_lags(column: str, *lag_days: int) -> Column:
        return sum_or_zero(F.when(F.col("lag").isin(*lag_days), F.col(column)))

    series = (
        union_all([date_spine, lagged_totals])
        .groupBy(F.date_from_unix_date("counts_on").alias("full_date"))
        .agg(
            F.max("first_day").alias("first_day"),
            sum_over_lags("sale_count", 0).alias("sale_count"),
            sum_over_lags("unit_value", 0).alias("unit_value"),
            sum_over_lags("unit_value", *range(7)).alias("value_7d"),
            sum_over_lags("unit_value", YOY_OFFSET_DAYS).alias("value_year_ago"),
        )
        .where("first_day IS NOT NULL")
    )
    has_prior_year = F.datediff("full_date", "first_day") >= YOY_OFFSET_DAYS
    return series.select(
        "full_date",
        "sale_count",
        "unit_value",
        "value_7d",
        F.sum("unit_value")
        .over(Window.partitionBy(F.year("full_date")).orderBy("full_date"))
        .alias("value_ytd"),
        F.when(has_prior_year, F.col("value_year_ago")).alias("value_year_ago"),
    )
