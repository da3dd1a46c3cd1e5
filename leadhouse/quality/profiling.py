"""Source column profiling: completeness, null rate drift and frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.functions.amounts import ceil_percent
from leadhouse.functions.dates import month_number, truncate_to_month
from leadhouse.functions.leads import lead_type_or_default
from leadhouse.operators.sampling import stratified_sample
from leadhouse.operators.shaping import stack
from leadhouse.operators.versions import current_leads


def profile(df: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute each column's `data_type`, `row_count` and `non_null` count in one pass, optionally per group.

    NaN counts as null. Empty strings, zero and false do not.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in group_columns}
    value_exprs = {
        name: f"nanvl({name}, NULL)" if dtype == "double" else name
        for name, dtype in dtypes.items()
    }
    counts = df.groupBy(*group_columns).agg(
        F.count("*").alias("_rows"),
        *[F.expr(f"count({expr}) AS {name}") for name, expr in value_exprs.items()],
    )
    column_stats = [
        f"'{name}', '{dtype}', _rows, {name}" for name, dtype in dtypes.items()
    ]
    return counts.selectExpr(
        *group_columns,
        stack("column_name, data_type, row_count, non_null", column_stats),
    )


def null_rate_drift(
    df: DataFrame, baseline_months: int = 3, tolerance_percent: int = 10
) -> DataFrame:
    """Compare each column's null rate per import month with the pooled rate of the preceding months.

    `drifted` flags a difference above the tolerance, such as when a feed stops sending a field.
    """
    with_month = df.withColumn("import_month", truncate_to_month("imported_on")).drop(
        "imported_on"
    )
    counts = profile(with_month, ["import_month"]).withColumn(
        "missing", F.col("row_count") - F.col("non_null")
    )
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(month_number("import_month"))
        .rangeBetween(-baseline_months, -1)
    )
    with_baseline = counts.withColumns(
        {
            "rows_before": F.sum("row_count").over(baseline_window),
            "missing_before": F.sum("missing").over(baseline_window),
        }
    )
    # Cross-multiply so that rounding error cannot flag a difference exactly equal to the tolerance.
    current_count, baseline_count = (
        F.col(name).cast("decimal(19,0)") for name in ("row_count", "rows_before")
    )
    scaled_diff = F.abs(
        baseline_count * F.col("missing") - current_count * F.col("missing_before")
    )
    return with_baseline.select(
        "import_month",
        "column_name",
        "row_count",
        "missing",
        (F.col("missing") / F.col("row_count")).alias("missing_share"),
        (F.col("missing_before") / F.col("rows_before")).alias("baseline_share"),
        F.coalesce(
            scaled_diff * 100 > current_count * baseline_count * tolerance_percent,
            F.lit(False),
        ).alias("drifted"),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Return exact counts of the non-null values that occur in at least `min_percent` percent of rows.

    Map-side aggregation means that a skewed value shuffles only one row per task.
    """
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    values = string_df.unpivot([], list(columns), "column_name", "key_value").where(
        "key_value IS NOT NULL"
    )
    counts = values.groupBy("column_name", "key_value").agg(
        F.count("*").alias("row_estimate")
    )
    return counts.where(
        F.col("row_estimate") * 100 >= df.agg(F.count("*")).scalar() * min_percent
    )


def inspection_sample(
    leads: DataFrame, percent: int = 1, min_per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample current leads, stratified by type and status, with a minimum sample size for small strata."""
    current = current_leads(
        leads, "lead_type_id", "status_name", "best_time_to_call", "updated_at"
    )
    sample = stratified_sample(
        current.withColumn("lead_type_id", lead_type_or_default()),
        strata=["lead_type_id", "status_name"],
        row_id="lead_id",
        quota=lambda size: F.greatest(
            ceil_percent(size, percent), F.lit(min_per_stratum)
        ),
        seed=seed,
    )
    return sample.select(
        "lead_id",
        "lead_type_id",
        "status_name",
        "stratum_size",
        "best_time_to_call",
        "updated_at",
    )
