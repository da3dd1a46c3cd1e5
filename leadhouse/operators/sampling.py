"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.operators.joins import lookup_join
from leadhouse.scratch import materialize

# Each stratum is ranked in 2**12 hash bins, so that a task sorts individual bins rather than a whole stratum.
BIN_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_id: str,
    quota: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Select the `quota(stratum_size)` rows with the lowest hashed `row_id` from each stratum.

    `row_id` must be unique. Hashes are first counted per bin to find the bins needed to fill the quota, and
    only the rows in those bins are sorted. Adds a `stratum_size` column.
    """
    row_hash = F.xxhash64(F.lit(seed), row_id)
    hashed = materialize(
        df.withColumns(
            {"_ticket": row_hash, "_bin": F.shiftright(row_hash, 64 - BIN_BITS)}
        )
    )
    stratum_window = Window.partitionBy(*strata)
    sample_size = quota(F.col("stratum_size"))
    candidate_bins = (
        hashed.groupBy(*strata, "_bin")
        .count()
        .select(
            *strata,
            "_bin",
            F.sum("count").over(stratum_window).alias("stratum_size"),
            (
                F.sum("count").over(stratum_window.orderBy("_bin")) - F.col("count")
            ).alias("_ahead"),
        )
        .where(F.col("_ahead") < sample_size)
    )
    rank_in_bin = F.row_number().over(
        Window.partitionBy(*strata, "_bin").orderBy("_ticket", row_id)
    )
    return (
        lookup_join(hashed, materialize(candidate_bins), *strata, "_bin", how="inner")
        .withColumn("_place", F.col("_ahead") + rank_in_bin)
        .where(F.col("_place") <= sample_size)
        .select(*df.columns, "stratum_size")
    )
