"""Compound ranking and recommendations based on customers' enquiry history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.functions.dates import timestamp_ntz_literal
from leadhouse.matching.leads import compound_enquiries
from leadhouse.operators.graphs import page_rank
from leadhouse.operators.ordered import OrderedGroups, row_number, lag_row, running_sum
from leadhouse.scratch import materialize


def compound_rank(
    leads: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over compounds, with an edge for each transition between a customer's consecutive enquiries."""
    ordered_enquiries = OrderedGroups.of(
        compound_enquiries(leads), ["customer_id"], ["created_at", "lead_id"]
    )
    # First enquiries and self-transitions have a null source. They add no edge, but keep the compound as a node.
    transitions = materialize(
        ordered_enquiries.with_scans(before=lag_row("compound_id"))
        .rows.selectExpr(
            "nullif(before.compound_id, compound_id) AS source", "compound_id AS target"
        )
        .groupBy("source", "target")
        .agg(F.count("source").alias("weight"))
    )
    compounds = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scores = page_rank(
        compounds.select("node"), transitions.where("weight > 0"), iterations, damping
    )
    return compounds.join(scores, "node").withColumnRenamed("node", "compound_id")


def _explode_ranking_scopes(history: DataFrame) -> DataFrame:
    """Emit each row once for the global ranking (`area_id` 0) and once for its area's ranking, if the area is known."""
    scopes_expr = "stack(2, false, 0L, true, area_id) AS (is_local, area_id)"
    return history.selectExpr("customer_id", "compound_id", scopes_expr).where(
        "area_id IS NOT NULL"
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Compute each compound's `rank` and `share` by customer count, globally and within its area."""
    counts = (
        _explode_ranking_scopes(history)
        .groupBy("is_local", "area_id", "compound_id")
        .count()
    )
    ranked = OrderedGroups.of(
        counts.withColumn("order", -F.col("count")),
        ["is_local", "area_id"],
        ["order", "compound_id"],
    ).with_scans(
        rank=row_number(),
        ahead=running_sum("count", inclusive=False),
        rest=running_sum("count", backward=True),
    )
    return ranked.rows.selectExpr(
        "is_local", "area_id", "rank", "compound_id", "count / (ahead + rest) AS share"
    )


def _same_area_rate(interests: DataFrame) -> float:
    """Estimate the probability that two of a customer's compounds share an area, averaged over customers."""
    same_area_pairs = F.col("asked").cast("double") * (F.col("asked") - 1)
    per_customer = (
        interests.where("is_local AND all_asked > 1")
        .groupBy("customer_id")
        .agg(
            F.sum(
                same_area_pairs / F.col("all_asked") / (F.col("all_asked") - 1)
            ).alias("loyalty")
        )
    )
    return per_customer.selectExpr(
        "(coalesce(sum(loyalty), 0) + 1) / (count(*) + 2)"
    ).first()[0]


def recommend_compounds(
    leads: DataFrame, compounds: DataFrame, cutoff_date: date, top_k: int = 5
) -> DataFrame:
    """Recommend up to `top_k` new compounds to each customer with enquiries before `cutoff_date`.

    Scores blend popularity within the customer's areas with global popularity, weighted by the observed same-area
    rate. The best new compounds are therefore near the top of the global or area rankings, so each ranking is
    only read to a depth of `top_k` plus the number of its compounds the customer has already enquired about.
    """
    history = materialize(
        compound_enquiries(leads)
        .where(F.col("created_at") < timestamp_ntz_literal(cutoff_date))
        .select("customer_id", "compound_id")
        .distinct()
        .join(compounds.select("compound_id", "area_id"), "compound_id", "left")
    )
    # The window partitions are bounded: a customer has at most one row per area, plus the global row.
    interests = materialize(
        _explode_ranking_scopes(history)
        .groupBy("customer_id", "is_local", "area_id")
        .agg(F.count("*").alias("asked"))
        .withColumn("all_asked", F.max("asked").over(Window.partitionBy("customer_id")))
    )
    same_area_rate = _same_area_rate(interests)
    scope_weight = F.when(
        F.col("is_local"), same_area_rate * F.col("asked") / F.col("all_asked")
    ).otherwise(1 - same_area_rate)
    candidates = (
        interests.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.col("asked") + top_k))
        )
        .join(
            materialize(_rank_by_popularity(history)), ["is_local", "area_id", "rank"]
        )
        .groupBy("customer_id", "compound_id")
        .agg(F.sum(scope_weight * F.col("share")).alias("score"))
        .join(history, ["customer_id", "compound_id"], "left_anti")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "compound_id"
    )
    ranked = candidates.select(
        "customer_id", F.row_number().over(rank_window).alias("place"), "compound_id"
    )
    return ranked.where(F.col("place") <= top_k)
