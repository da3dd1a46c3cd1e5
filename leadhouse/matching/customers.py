"""Rule-based entity resolution for customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.text import normalise_text, phone_key
from leadhouse.operators.graphs import connected_components
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.similar_text import find_similar_pairs
from leadhouse.operators.versions import current_customers
from leadhouse.scratch import materialize


def find_similar_customers(customers: DataFrame) -> DataFrame:
    """Return pairs of current customers with the same address and names within an edit distance of two."""
    records = current_customers(customers, "name", "address").select(
        F.col("customer_id").alias("id"),
        normalise_text("address").alias("block"),
        normalise_text("name").alias("text"),
    )
    return find_similar_pairs(complete_rows(records)).toDF(
        "customer_a", "customer_b", "distance"
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Build edges from each id to the lowest id that shares its phone, or its name and address, in any version."""
    normalised = customers.select(
        "customer_id",
        phone_key("phone_number").alias("phone"),
        normalise_text("name").alias("name"),
        normalise_text("address").alias("address"),
    )
    # A normalised address is never empty, so (phone, '') keys cannot collide with (name, address) keys.
    match_keys = materialize(
        complete_rows(
            normalised.selectExpr(
                "customer_id AS a",
                "stack(2, phone, '', name, address) AS (clue, place)",
            )
        )
    )
    shared_keys = (
        match_keys.groupBy("clue", "place")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .where("b < last")
    )
    return lookup_join(match_keys, shared_keys, "clue", "place", how="inner").select(
        "a", "b"
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Map each customer id to a `person_id`, the lowest id in its connected component of the identity graph."""
    valid_customers = complete_rows(customers, "customer_id")
    components = materialize(
        connected_components(_build_identity_edges(valid_customers)).toDF(
            "customer_id", "component"
        )
    )
    clusters = components.groupBy("component").agg(
        F.min("customer_id").alias("person_id"), F.count("*").alias("cluster_size")
    )
    cluster_members = lookup_join(components, clusters, "component", how="inner")
    return (
        valid_customers.select("customer_id")
        .distinct()
        .join(cluster_members, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(person_id, customer_id) AS person_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
