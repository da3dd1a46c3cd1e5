"""Lead conversion reports: funnel by source, agent rankings, cohorts and sales cycle length."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.functions.amounts import sum_or_zero
from leadhouse.functions.dates import (
    days_between,
    month_number,
    truncate_to_month,
    truncate_to_quarter,
)
from leadhouse.functions.leads import has_reservation_date, id_or_unknown
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.quantiles import value_distribution, percentile
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.versions import (
    current_leads,
    current_sales,
    prefilter_leads_by_sales,
)
from leadhouse.reports.sales import priced_sales


def leads_with_sales(leads: DataFrame, sales: DataFrame, *columns: str) -> DataFrame:
    """Return current leads with their `sale_count`, `signed_count`, `unit_value` and `last_reservation`.

    Sales are pre-aggregated per lead, so the join is one-to-one.
    """
    totals = (
        priced_sales(sales, "lead_id", "date_of_reservation", "date_of_contraction")
        .groupBy("lead_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.count("date_of_contraction").alias("signed_count"),
            F.sum("unit_value").alias("unit_value"),
            F.max("date_of_reservation").alias("last_reservation"),
        )
    )
    joined = current_leads(leads, *columns).join(totals, "lead_id", "left")
    return joined.fillna(0, ["sale_count", "signed_count", "unit_value"])


def leads_with_conversion_day(
    leads: DataFrame, sales: DataFrame, *columns: str
) -> DataFrame:
    """Return current leads with `converted_on`, the first reservation date on or after their creation date.

    Leads with a null `created_at` are dropped. Reservations are deduplicated by lead and date, which limits
    join fan-out to one row per calendar day regardless of how many sales a lead has.
    """
    dated_leads = complete_rows(
        current_leads(leads, *columns, "created_at"), "created_at"
    )
    reservation_dates = (
        current_sales(sales, "lead_id", "date_of_reservation")
        .select("lead_id", F.to_date("date_of_reservation").alias("reserved_on"))
        .distinct()
    )
    eligible_date = F.when(
        F.col("reserved_on") >= F.to_date("created_at"), F.col("reserved_on")
    )
    joined = dated_leads.join(reservation_dates, "lead_id", "left")
    return joined.groupBy(*dated_leads.columns).agg(
        F.min(eligible_date).alias("converted_on")
    )


def funnel_by_source(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Count leads at each funnel stage (contacted, met, reserved, signed) per creation month and source."""
    lead_sales = leads_with_sales(
        leads,
        sales,
        "meeting_flag",
        "lead_source",
        "created_at",
        "date_of_last_contact",
    )
    source = F.trim(F.lower("lead_source"))
    return (
        lead_sales.groupBy(
            truncate_to_month("created_at").alias("created_month"),
            source.alias("lead_source"),
        )
        .agg(
            F.count("*").alias("lead_count"),
            F.count("date_of_last_contact").alias("contacted"),
            F.count_if(F.col("meeting_flag") > 0).alias("met"),
            F.count_if(F.col("sale_count") > 0).alias("reserved"),
            F.count_if(F.col("signed_count") > 0).alias("signed"),
        )
        .withColumn("conversion", F.col("reserved") / F.col("lead_count"))
    )


def agent_leaderboard(
    leads: DataFrame, sales: DataFrame, agents: DataFrame
) -> DataFrame:
    """Rank agents by sales value within each department and lead creation quarter."""
    totals = (
        complete_rows(
            leads_with_sales(leads, sales, "user_id", "created_at"), "created_at"
        )
        .groupBy(
            truncate_to_quarter("created_at").alias("created_quarter"),
            id_or_unknown("user_id"),
        )
        .agg(
            F.count("*").alias("lead_count"),
            F.count_if(F.col("sale_count") > 0).alias("converted"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("unit_value").alias("unit_value"),
        )
    )
    rank_window = Window.partitionBy("created_quarter", "department").orderBy(
        F.desc("unit_value")
    )
    return totals.join(agents, "user_id", "left").select(
        "created_quarter",
        "user_id",
        "department",
        "lead_count",
        "converted",
        "sale_count",
        "unit_value",
        F.rank().over(rank_window).alias("value_rank"),
    )


def cohort_conversion(
    leads: DataFrame, sales: DataFrame, as_of: date, max_months: int = 12
) -> DataFrame:
    """Compute each monthly cohort's cumulative conversion rate by months since creation, up to `as_of`."""
    months_to_convert = month_number("converted_on") - month_number("created_at")
    cohort_counts = (
        leads_with_conversion_day(leads, sales)
        .groupBy(
            truncate_to_month("created_at").alias("cohort_month"),
            months_to_convert.alias("wait"),
        )
        .agg(F.count("*").alias("leads"))
    )
    months_after = F.col("months_after")
    return (
        cohort_counts.withColumn(
            "months_after", F.explode(F.sequence(F.lit(0), F.lit(max_months)))
        )
        .where(
            month_number("cohort_month") + months_after
            <= month_number(F.lit(as_of - timedelta(days=1)))
        )
        .groupBy("cohort_month", "months_after")
        .agg(
            F.sum("leads").alias("cohort_size"),
            sum_or_zero(F.when(F.col("wait") <= months_after, F.col("leads"))).alias(
                "converted"
            ),
        )
        .withColumn("conversion", F.col("converted") / F.col("cohort_size"))
    )


def sales_cycle(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute exact percentiles of enquiry-to-reservation and reservation-to-contract days per property type."""
    reservations = current_sales(
        sales,
        "lead_id",
        "date_of_reservation",
        "date_of_contraction",
        "property_type_id",
    ).where(has_reservation_date())
    stage_cols = [
        days_between("created_at", "date_of_reservation").alias("to_reservation"),
        days_between("date_of_reservation", "date_of_contraction").alias("to_contract"),
    ]
    durations = (
        lookup_join(
            reservations,
            current_leads(prefilter_leads_by_sales(sales, leads), "created_at"),
            "lead_id",
        )
        .unpivot("property_type_id", stage_cols, "stage", "days")
        .where("days >= 0")
    )
    group_cols = ["stage", "property_type_id"]
    return (
        value_distribution(durations, group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("sale_count"),
            *[
                percentile(percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ],
            (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias(
                "mean_days"
            ),
        )
    )
