"""Tiled pair generation, so that no single task has to hold or self-join an entire large group."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.joins import lookup_join
from leadhouse.scratch import materialize, materialize_with_count

TILE_MEMBERS = 256
# Keep this small: an item pair present in all of these baskets is generated once per pair of baskets.
UNPAIRED_BASKETS = 4
# Small enough for a task to expand each row into several narrow rows and sort them in memory.
TASK_ROWS = 200_000


def repartition_by_key(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition by key into partitions of at most about `TASK_ROWS` rows, given an approximate `row_count`.

    A later window partitioned by this key plus other columns needs no shuffle, so rows generated in between
    stay in their partition.
    """
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(row_count // TASK_ROWS + 1, min_partitions), *key)


def build_tiles(rows: DataFrame, member_column: str, *group_keys: str) -> DataFrame:
    """Split each group into `members` arrays of about `TILE_MEMBERS` values. Requires a `group_size` column."""
    tile_id = F.pmod(
        F.xxhash64(member_column), F.ceil(F.col("group_size") / TILE_MEMBERS)
    )
    return rows.groupBy(*group_keys, tile_id.alias("tile")).agg(
        F.collect_list(member_column).alias("members")
    )


def explode_tile_pairs(tile_pairs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode tile pairs `members_a`, `members_b` into member pairs `low`, `high`, distributed across all tasks.

    A tile paired with itself (flagged by `same_tile`) yields each pair once.
    """
    repartitioned = tile_pairs.repartition(
        int(tile_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        repartitioned.withColumn("_a", F.explode("members_a"))
        .withColumn("_b", F.explode("members_b"))
        .where("NOT same_tile OR _a < _b")
        .selectExpr(
            "least(_a, _b) AS low", "greatest(_a, _b) AS high", *passthrough_columns
        )
    )


def pairs_in_groups(rows: DataFrame, *group_keys: str) -> DataFrame:
    """Return every pair `low`, `high` of `item` values within each group, along with the group keys."""
    sizes = (
        rows.groupBy(*group_keys)
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    tiles = materialize(
        build_tiles(
            lookup_join(rows, sizes, *group_keys, how="inner"), "item", *group_keys
        )
    )
    tile_pairs = (
        tiles.toDF(*group_keys, "tile_a", "members_a")
        .join(tiles.toDF(*group_keys, "tile_b", "members_b"), list(group_keys))
        .where("tile_a <= tile_b")
        .withColumn("same_tile", F.expr("tile_a = tile_b"))
    )
    return explode_tile_pairs(tile_pairs, *group_keys)


def co_occurrence(rows: DataFrame) -> DataFrame:
    """Return the item pairs `low`, `high` that share at least two baskets, given rows of `basket` and `item`.

    The output includes the basket counts `shared`, `low_baskets`, `high_baskets` and `all_baskets`. The
    largest baskets may contain nearly all items, so they are never expanded into pairs. Instead, each item
    has a membership bitmask for them, and the number of bits a pair has in common is added to its count.
    Pairs come from the other baskets and from the intersections of two large ones, where every pair
    qualifies. Items that appear in only one basket are excluded.
    """
    basket_items = materialize(rows.distinct())
    basket_sizes, basket_count = materialize_with_count(
        basket_items.groupBy("basket").count()
    )
    largest = [
        row.basket
        for row in basket_sizes.orderBy(F.desc("count")).take(UNPAIRED_BASKETS)
    ]
    bit = F.coalesce(
        *[
            F.when(F.col("basket") == basket, 1 << n)
            for n, basket in enumerate(largest)
        ],
        F.lit(0),
    )
    items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.sum(bit).alias("bits"))
        .where("baskets > 1")
    )
    regular = lookup_join(
        basket_items.where(bit == 0), items.select("item"), "item", how="left_semi"
    )
    pair_masks = [
        (1 << a) + (1 << b) for a, b in combinations(range(UNPAIRED_BASKETS), 2)
    ]
    overlaps = items.withColumn("basket", F.explode(F.lit(pair_masks))).where(
        "bits & basket = basket"
    )
    candidates = regular.selectExpr("basket", "item", "1 AS weight").union(
        overlaps.selectExpr("basket", "item", "0")
    )
    return (
        pairs_in_groups(candidates, "basket", "weight")
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("shared"))
        .join(items.toDF("low", "low_baskets", "low_bits"), "low")
        .join(items.toDF("high", "high_baskets", "high_bits"), "high")
        .withColumn("shared", F.expr("shared + bit_count(low_bits & high_bits)"))
        .where("shared > 1")
        .select(
            "low",
            "high",
            "shared",
            "low_baskets",
            "high_baskets",
            F.lit(basket_count).alias("all_baskets"),
        )
    )
