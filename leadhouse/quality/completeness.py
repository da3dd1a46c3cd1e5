"""Find records missed by incremental loads by replaying all daily watermarks against the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import amount_or_zero, sum_or_zero
from leadhouse.functions.dates import (
    MIN_TIMESTAMP,
    days_between,
    truncate_to_month,
    timestamp_ntz_literal,
)
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.ordered import OrderedGroups, max_before
from leadhouse.operators.quantiles import value_distribution, percentile
from leadhouse.operators.shaping import complete_rows, union_with_labels
from leadhouse.operators.versions import keep_first, latest_sale_rows


def _daily_watermarks(df: DataFrame, **watermarks: Column) -> DataFrame:
    """For each `imported_on` date, return the maximum of each timestamp over all earlier imports."""
    daily_max = df.groupBy("imported_on").agg(
        *[F.max(value).alias(f"_{name}") for name, value in watermarks.items()]
    )
    previous_max = OrderedGroups.of(daily_max, [], ["imported_on"]).with_scans(
        **{name: max_before(f"_{name}") for name in watermarks}
    )
    return previous_max.rows.select(
        "imported_on",
        *[
            F.greatest(name, timestamp_ntz_literal(MIN_TIMESTAMP)).alias(name)
            for name in watermarks
        ],
    )


def missed_lead_changes(leads: DataFrame) -> DataFrame:
    """Return the lead versions that exceeded neither watermark on the day they first arrived.

    `newest` is true if no later version exists, in which case the warehouse is never corrected.
    """
    versions = complete_rows(leads, "id").selectExpr(
        "id AS lead_id", "updated_at", "created_at", "imported_on"
    )
    watermarks = _daily_watermarks(
        versions, updated_mark=F.col("updated_at"), created_mark=F.col("created_at")
    )
    missed = (
        versions.groupBy("lead_id", "updated_at", "created_at")
        .agg(F.min("imported_on").alias("imported_on"))
        .join(watermarks, "imported_on")
        .where("(updated_at > updated_mark OR created_at > created_mark) IS NOT TRUE")
    )
    last_updates = versions.groupBy("lead_id").agg(
        F.max("updated_at").alias("last_update")
    )
    return lookup_join(missed, last_updates, "lead_id", how="inner").select(
        "lead_id",
        "updated_at",
        "created_at",
        F.col("imported_on").alias("arrived_on"),
        days_between(F.coalesce("updated_at", "created_at"), "imported_on").alias(
            "days_late"
        ),
        F.col("updated_at").eqNullSafe(F.col("last_update")).alias("newest"),
    )


def reconcile_sales(sales: DataFrame) -> DataFrame:
    """Summarize by reservation month the sales that daily appends would miss, leave stale or load correctly."""
    versions = complete_rows(sales, "id")
    compared_columns = ("date_of_contraction", "unit_value", "actual_value")
    compared_values = F.struct(
        "date_of_contraction",
        amount_or_zero("unit_value").alias("unit_value"),
        amount_or_zero("actual_value").alias("actual_value"),
    )
    watermarks = _daily_watermarks(
        versions, mark=F.to_date("date_of_reservation").cast("timestamp_ntz")
    )
    extracted = (
        versions.join(watermarks, "imported_on")
        .where("date_of_reservation > mark")
        .select(versions.columns)
    )
    loaded = keep_first(extracted, ["id"], ["imported_on"], compared_columns).select(
        "id", compared_values.alias("loaded")
    )
    source = latest_sale_rows(
        versions, "date_of_reservation", *compared_columns
    ).select(
        "id",
        truncate_to_month("date_of_reservation").alias("reservation_month"),
        compared_values.alias("source"),
    )
    outcome = (
        F.when(F.col("loaded").isNull(), "missed")
        .when(F.col("loaded") == F.col("source"), "same")
        .otherwise("stale")
    )
    return (
        source.join(loaded, "id", "left")
        .groupBy("reservation_month", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("source.unit_value").alias("source_value"),
            sum_or_zero("loaded.unit_value").alias("loaded_value"),
        )
    )


def import_delays(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarize the days from a lead change or reservation to its first import, by table and import month.

    Daily loads assume a delay of at most one day. The percentiles show the watermark lookback they would need.
    """
    events = union_with_labels(
        "table_name",
        {
            "raw_leads": leads.selectExpr(
                "id", "coalesce(updated_at, created_at) AS happened_at", "imported_on"
            ),
            "raw_sales": sales.selectExpr(
                "id", "date_of_reservation AS happened_at", "imported_on"
            ),
        },
    )
    arrivals = (
        complete_rows(events, "id")
        .where(F.col("happened_at") > timestamp_ntz_literal(MIN_TIMESTAMP))
        .groupBy("table_name", "id", "happened_at")
        .agg(F.min("imported_on").alias("arrived_on"))
        .withColumn("import_month", truncate_to_month("arrived_on"))
    )
    group_columns = ["table_name", "import_month"]
    return (
        value_distribution(
            arrivals, group_columns, days_between("happened_at", "arrived_on")
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("copies").alias("arrivals"),
            sum_or_zero(F.when(F.col("value") > 1, F.col("copies"))).alias("late"),
            *[
                percentile(percent).alias(f"p{percent}_days")
                for percent in (50, 95, 99)
            ],
            F.max("value").alias("max_days"),
        )
    )
