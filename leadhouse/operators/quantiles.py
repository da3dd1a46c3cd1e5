"""Exact medians and percentiles for groups of any size.

Spark's `percentile` collects a group's distinct values in one buffer. This module instead counts each value,
computes cumulative counts in sorted order across tasks, and selects the value at each requested rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import ceil_percent, integer_divide
from leadhouse.operators.ordered import OrderedGroups, running_sum


def value_distribution(
    df: DataFrame, keys: Sequence[str], value: Column | str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct non-null `value`, with any additional `aggregates`.

    `copies` counts the rows with that value, `smaller` those with a smaller value, and `size` all rows in the group.
    """
    with_value = df.withColumn(
        "value", F.col(value) if isinstance(value, str) else value
    )
    value_counts = (
        with_value.where("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"), *aggregates)
    )
    ranked = OrderedGroups.of(value_counts, keys, ["value"]).with_scans(
        smaller=running_sum("copies", inclusive=False),
        _rest=running_sum("copies", backward=True),
    )
    return ranked.rows.withColumn("size", F.col("smaller") + F.col("_rest")).drop(
        "_rest"
    )


def _value_at(rank: Column) -> Column:
    return F.max(F.when(F.col("smaller") < rank, F.col("value")))


def percentile(percent: int) -> Column:
    """Aggregate a `value_distribution` to the value at 1-based rank ceil(percent / 100 * size)."""
    return _value_at(ceil_percent(F.col("size"), percent))


def median() -> Column:
    """Aggregate a `value_distribution` to its middle value, or the mean of the two middle values."""
    return (
        percentile(50).cast("double") + _value_at(integer_divide(F.col("size"), 2) + 1)
    ) / 2
