"""Finance reports: reservation ageing, income realisation, payment schedules and price outliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import (
    amount_or_zero,
    positive_amount,
    sum_or_zero,
    to_int_amount,
    integer_divide,
)
from leadhouse.functions.dates import (
    days_between,
    month_from_number,
    month_number,
    truncate_to_month,
    timestamp_ntz_literal,
)
from leadhouse.functions.leads import has_reservation_date
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.quantiles import value_distribution, median
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.spans import totals_per_step
from leadhouse.operators.versions import (
    current_leads,
    current_sales,
    prefilter_leads_by_sales,
)
from leadhouse.plans.cleaning import PAYMENT_YEARS_BOUNDS
from leadhouse.reports.sales import priced_sales
from leadhouse.scratch import materialize


def unsigned_ageing(
    sales: DataFrame, leads: DataFrame, agents: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate reservations still unsigned at the start of `as_of` by agent department and age band."""
    age = F.col("age")
    is_signed = F.coalesce(
        F.col("date_of_contraction") < timestamp_ntz_literal(as_of), F.lit(False)
    )
    unsigned_sales = (
        priced_sales(
            sales,
            "lead_id",
            "date_of_reservation",
            "date_of_contraction",
            "expected_value",
        )
        .withColumn("age", days_between("date_of_reservation", F.lit(as_of)))
        .where(has_reservation_date() & (age > 0) & ~is_signed)
    )
    age_band = (
        F.when(age <= 30, "1-30")
        .when(age <= 90, "31-90")
        .when(age <= 180, "91-180")
        .otherwise("181+")
    )
    return (
        lookup_join(
            unsigned_sales,
            current_leads(prefilter_leads_by_sales(sales, leads), "user_id"),
            "lead_id",
        )
        .join(agents, "user_id", "left")
        .groupBy("department", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("unit_value").alias("unit_value"),
            F.sum(amount_or_zero("expected_value")).alias("expected_value"),
            F.max(age).alias("oldest_days"),
        )
    )


def income_realisation(sales: DataFrame, compounds: DataFrame) -> DataFrame:
    """Compare actual with expected income per contract month and developer.

    Only sales with both amounts are compared, since treating a null as 0 would look like a shortfall.
    """
    signed_sales = complete_rows(
        current_sales(
            sales,
            "date_of_contraction",
            "expected_value",
            "actual_value",
            "compound_id",
        ),
        "date_of_contraction",
    )
    expected = to_int_amount("expected_value")
    actual = to_int_amount("actual_value")
    has_both_amounts = expected.isNotNull() & actual.isNotNull()
    return (
        signed_sales.join(compounds, "compound_id", "left")
        .groupBy(
            truncate_to_month("date_of_contraction").alias("contract_month"),
            "developer_id",
        )
        .agg(
            F.count("*").alias("signed_count"),
            F.count_if(has_both_amounts).alias("comparable_count"),
            sum_or_zero(F.when(has_both_amounts, expected)).alias("expected_value"),
            sum_or_zero(F.when(has_both_amounts, actual)).alias("actual_value"),
            F.count_if(actual < expected).alias("short_count"),
        )
        .withColumn("realisation", F.try_divide("actual_value", "expected_value"))
    )


def payment_schedule(sales: DataFrame) -> DataFrame:
    """Compute the instalments due on signed sales per month and sale category.

    A payment plan starts the month after the contract. Instalments are equal, with any remainder added to the last.
    """
    years = F.col("years_of_payment")
    price = F.col("price")
    months = F.col("months")
    payment_plans = (
        current_sales(
            sales,
            "date_of_contraction",
            "unit_value",
            "years_of_payment",
            "sale_category",
        )
        .fillna({"years_of_payment": 0})
        .withColumn("price", positive_amount("unit_value"))
        .transform(complete_rows, "price", "date_of_contraction")
        .where((years >= 0) & (years < PAYMENT_YEARS_BOUNDS[1]))
        .withColumn("months", F.greatest(F.round(years * 12).try_cast("int"), F.lit(1)))
        .withColumn("paid_off", month_number("date_of_contraction") + 1 + months)
    )

    def build_span(
        months_before_payoff: Column | int, instalments: int, amount: Column
    ) -> Column:
        return F.struct(
            (F.col("paid_off") - months_before_payoff).alias("month"),
            F.lit(instalments).alias("instalments"),
            amount.cast("bigint").alias("amount_due"),
        )

    span_structs = F.array(
        build_span(months, 1, integer_divide(price, months)),
        build_span(1, 0, price % months),
    )
    spans = payment_plans.select("sale_category", "paid_off", F.inline(span_structs))
    monthly_totals = totals_per_step(
        spans, ["sale_category"], "month", "paid_off", ["instalments", "amount_due"]
    )
    return monthly_totals.select(
        month_from_number("month").alias("due_month"),
        "sale_category",
        "instalments",
        "amount_due",
    )


def price_outliers(
    sales: DataFrame, mad_threshold: int = 6, min_samples: int = 5
) -> DataFrame:
    """Detect price outliers per area and property type using the median absolute deviation (MAD).

    A sale is an outlier if its price is more than `mad_threshold` MADs from the group median.
    Medians are used throughout so that a data entry error cannot mask itself by skewing the baseline.
    """
    group_cols = ("area_id", "property_type_id")
    latest_sales = current_sales(sales, *group_cols, "unit_value")
    prices = materialize(
        complete_rows(
            latest_sales.select(
                "sale_id", *group_cols, positive_amount("unit_value").alias("price")
            )
        )
    )

    def compute_medians(
        df: DataFrame, value: Column, output_col: str, *extra_cols: str
    ) -> DataFrame:
        distribution = value_distribution(df, [*group_cols, *extra_cols], value).where(
            F.col("size") >= min_samples
        )
        return materialize(
            distribution.groupBy(*group_cols, *extra_cols).agg(
                median().alias(output_col)
            )
        )

    abs_deviation = F.abs(F.col("price") - F.col("median_price"))
    with_median = lookup_join(
        prices,
        compute_medians(prices, F.col("price"), "median_price"),
        *group_cols,
        how="inner",
    )
    group_stats = compute_medians(
        with_median, abs_deviation, "spread", "median_price"
    ).where("spread > 0")
    outliers = prices.join(group_stats, list(group_cols)).where(
        abs_deviation > mad_threshold * F.col("spread")
    )
    return outliers.select("sale_id", *group_cols, "price", "median_price", "spread")
