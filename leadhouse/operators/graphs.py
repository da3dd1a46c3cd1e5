"""Graph algorithms as iterative joins, checkpointed so that losing an executor recomputes only one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.joins import join_null_safe, lookup_join
from leadhouse.operators.shaping import literal_rows, union_all
from leadhouse.scratch import materialize, materialize_with_count

CHECKPOINT_INTERVAL = 5
CONVERGENCE_TOLERANCE = 1e-13


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges `a`, `b` with its `component`, identified by a member's id.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours, then drops
    self-loops. The ranking uses a new hash each time, so even a chain of ascending ids shrinks by a constant
    factor per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges, edge_count = materialize_with_count(_canonicalize_edges(edges))
    while edge_count or not contractions:
        # The first iteration ranks by id, which immediately contracts any star centred on its lowest id.
        priority = (
            F.xxhash64("leader", F.lit(len(contractions)))
            if contractions
            else F.col("leader")
        )
        leaders = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, leader)")
            .groupBy("node")
            .agg(F.min_by("leader", priority).alias("leader"))
        )
        contractions.append(leaders)
        for end in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(end, "leader"), end)
                .drop(end)
                .withColumnRenamed("leader", end)
            )
        edges, edge_count = materialize_with_count(_canonicalize_edges(edges))

    components = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        joined = lookup_join(leaders, components.toDF("leader", "component"), "leader")
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _normalize_weights(edges: DataFrame, *source_keys: str) -> DataFrame:
    """Replace each edge's `weight` with its `share` of the source's total outgoing weight."""
    totals = edges.groupBy(*source_keys).agg(F.sum("weight").alias("_total"))
    normalized = lookup_join(edges, totals, *source_keys, how="inner").withColumn(
        "share", F.expr("weight / _total")
    )
    return normalized.drop("weight", "_total")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return `node` and `score` after `iterations` rounds of PageRank over edges `source`, `target`, `weight`.

    Dangling nodes (no outgoing edges) distribute their score over all nodes. A virtual node with a null id
    tracks their total score, so each iteration is one join and one sum, with no separate pass for that total.
    """
    source_nodes = edges.select(
        F.col("source").alias("node"), F.lit(True).alias("has_exit")
    ).distinct()
    nodes, node_count = materialize_with_count(nodes.join(source_nodes, "node", "left"))
    uniform = 1 / max(node_count, 1)
    from_virtual = nodes.select(
        F.col("node").alias("target"),
        F.lit(uniform).alias("share"),
        F.lit((1 - damping) * uniform).alias("base"),
    )
    to_nodes = union_all(
        [
            _normalize_weights(edges, "source").withColumn("base", F.lit(0.0)),
            from_virtual,
        ]
    )
    dangling_nodes = nodes.where("has_exit IS NULL").select(
        F.col("node").alias("target")
    )
    to_virtual = to_nodes.join(dangling_nodes, "target", "left_semi").drop("target")
    virtual_self_loop = literal_rows(
        nodes.sparkSession, [(0.0, 0.0)], "share double, base double"
    )
    links = materialize(union_all([to_nodes, to_virtual, virtual_self_loop]))

    scores = (
        links.where("source IS NULL")
        .groupBy("target")
        .agg(F.sum("share").alias("score"))
    )
    for iteration in range(1, iterations + 1):
        scores = (
            join_null_safe(links, scores.toDF("source", "score"), ["source"], "inner")
            .groupBy("target")
            .agg(
                F.sum(F.col("base") + damping * F.col("share") * F.col("score")).alias(
                    "score"
                )
            )
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.where("target IS NOT NULL").toDF("node", "score")


def absorption_probability(
    edges: DataFrame, chain_key: str, goal_state: str
) -> DataFrame:
    """Return the `probability` that a weighted random walk ends at `goal_state`, per `chain_key` and `source`.

    States without outgoing edges are absorbing, and `goal_state` must be one of them. States that cannot
    reach it are omitted. The transition matrix is squared until the relative increase in every probability
    is within `CONVERGENCE_TOLERANCE`, which also approximately bounds the remaining error.
    """
    walks = materialize(_normalize_weights(edges, chain_key, "source"))
    while True:
        next_hops = walks.selectExpr(
            chain_key,
            "source AS target",
            "target AS next_target",
            "share AS next_share",
        )
        reached_goal = F.col("target") == goal_state
        walks = materialize(
            walks.join(next_hops, [chain_key, "target"], "left")
            .where(reached_goal | F.col("next_target").isNotNull())
            .withColumn("earlier", F.when(reached_goal, F.col("share")).otherwise(0.0))
            .groupBy(
                chain_key, "source", F.coalesce("next_target", "target").alias("target")
            )
            .agg(
                F.expr("sum(share * coalesce(next_share, 1)) AS share"),
                F.sum("earlier").alias("earlier"),
            )
        )
        absorbed = walks.where(reached_goal)
        if absorbed.where(
            F.col("share") > F.col("earlier") * (1 + CONVERGENCE_TOLERANCE)
        ).isEmpty():
            return absorbed.select(
                chain_key, "source", F.least("share", F.lit(1.0)).alias("probability")
            )
