"""Month-ahead forecast of daily lead volume per region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.dates import day_of_week
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.versions import current_leads
from leadhouse.scratch import materialize

# Weekly exponential decay factors. Overall volume is seasonal and can be estimated well from a few weeks.
# A region's share is more stable, but takes a longer history to estimate.
VOLUME_DECAY = 0.7
SHARE_DECAY = 0.95


def forecast_lead_volume(
    leads: DataFrame, areas: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual daily new leads per region for `horizon_days` days from `start_date`.

    The forecast is recent weekly volume * region share * weekday share, all estimated from data before `start_date`.
    """
    daily_counts = materialize(
        complete_rows(current_leads(leads, "area_id", "created_at"))
        .join(complete_rows(areas, "region"), "area_id")
        .groupBy("region", F.to_date("created_at").alias("full_date"))
        .agg(F.count("*").alias("leads"))
    )
    # Decay by whole weeks so that all weekdays are weighted equally.
    weeks_ago = F.floor((F.datediff(F.lit(start_date), "full_date") - 1) / 7)
    history = daily_counts.where(F.col("full_date") < F.lit(start_date))
    lead_count = F.col("leads")
    share_weight = F.sum(lead_count * F.pow(F.lit(SHARE_DECAY), weeks_ago))
    total_week_weight = (1 - F.pow(F.lit(VOLUME_DECAY), F.max(weeks_ago) + 1)) / (
        1 - VOLUME_DECAY
    )
    weekly_volume, total_share_weight, *weekday_counts = history.agg(
        F.sum(lead_count * F.pow(F.lit(VOLUME_DECAY), weeks_ago)) / total_week_weight,
        share_weight,
        *[
            F.sum(F.when(day_of_week("full_date") == weekday, lead_count))
            for weekday in range(7)
        ],
    ).first()
    smoothed = [(count or 0) + 1 for count in weekday_counts]
    weekday_share = F.get(
        F.lit([count / sum(smoothed) for count in smoothed]), day_of_week("full_date")
    )

    volume_per_weight = (
        weekly_volume / total_share_weight if total_share_weight else 0.0
    )
    return (
        history.groupBy("region")
        .agg((share_weight * volume_per_weight).alias("weekly"))
        .withColumn(
            "full_date",
            F.explode(
                F.sequence(
                    F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
                )
            ),
        )
        .join(daily_counts, ["region", "full_date"], "left")
        .select(
            "region",
            "full_date",
            F.coalesce(lead_count, F.lit(0)).alias("actual_leads"),
            (F.col("weekly") * weekday_share).alias("forecast_leads"),
        )
    )
