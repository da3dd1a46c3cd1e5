"""Aggregate time intervals into per-period totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_per_step(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Sum each integer amount over the active spans, for every key and time step that a span covers.

    Steps are integer day or month indexes. Spans are half-open intervals [`start_col`, `end_col`), and the
    output step is returned in `start_col`. Spans are never exploded: each emits a positive delta at its start
    and a negative delta at its end. The deltas are pre-aggregated, so the running total processes at most
    one row per key and calendar step.
    """
    measures = [*amount_cols, "_spans"]
    deltas = [
        F.struct(
            F.col(step_col).alias("_step"),
            *[(F.col(name) * sign).alias(name) for name in measures],
        )
        for step_col, sign in ((start_col, 1), (end_col, -1))
    ]
    net_deltas = (
        spans.where(F.col(start_col) < F.col(end_col))
        .withColumn("_spans", F.lit(1))
        .select(*keys, F.inline(F.array(*deltas)))
        .groupBy(*keys, "_step")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    window = Window.partitionBy(*keys).orderBy("_step")
    running_totals = net_deltas.withColumns(
        {
            "_next": F.lead("_step").over(window),
            **{name: F.sum(name).over(window) for name in measures},
        }
    )
    steps = F.explode(F.sequence("_step", F.col("_next") - 1))
    return running_totals.where("_spans > 0").select(
        *keys, steps.alias(start_col), *amount_cols
    )
