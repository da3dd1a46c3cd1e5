"""Probabilistic record linkage for customers, trained without manual labels.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969). Each field contributes a match
weight log(m / u), where m and u are the probabilities of its agreement level among matches and non-matches.
u is estimated from random pairs. m is estimated from high-confidence matches on the other fields: pairs sharing
a phone give m for the remaining fields, and pairs matching on name and address give m for the phone.

All versions of a customer are included. Versions are compared within blocks, and oversized blocks are
sub-blocked on further fields, never truncated. Versions that share blocks on two identity fields are always
compared, as are those with identical identity fields.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.text import PHONE_DIGITS, normalise_text, phone_key
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.ordered import OrderedGroups, lag_row
from leadhouse.operators.pairs import repartition_by_key, pairs_in_groups
from leadhouse.operators.shaping import complete_rows, stack, union_all
from leadhouse.operators.similar_text import find_similar_pairs
from leadhouse.operators.versions import keep_first
from leadhouse.scratch import materialize, materialize_with_count

# The comparison fields, each with the maximum edit distance at which two values count as similar.
MAX_EDIT_DISTANCES = {
    "name": 2,
    "phone": 1,
    "address": 1,
    "customer_type": 0,
    "area": 0,
}
AGREEMENT_LEVELS = ("same", "similar", "different")
MERGE_FROM, REVIEW_FROM = 0.95, 0.05
# Blocks with more versions than this are split by each of `SUB_BLOCKING_FIELDS` in turn.
CROWDED_BLOCK = 200
SUB_BLOCKING_FIELDS = ("area", "address", "name", "phone")
# Oversized blocks are also split by each of these independently, and the pairs from all splits are unioned.
IDENTITY_FIELDS = ("phone", "address", "name")

_FIELDS = tuple(MAX_EDIT_DISTANCES)
_SAME_PHONE = "phone = 'same'"
_SAME_RESIDENT = "address = 'same' AND name IN ('same', 'similar')"


def _build_customer_versions(customers: DataFrame, leads: DataFrame) -> DataFrame:
    """Return each distinct `version` of a customer's normalised attributes, with their most frequent enquiry area."""
    area_counts = (
        complete_rows(leads, "customer_id", "area_id")
        .groupBy("customer_id", "area_id")
        .count()
    )
    main_area = keep_first(area_counts, ["customer_id"], ["count DESC"], ["area_id"])
    return (
        complete_rows(customers, "customer_id")
        .join(main_area, "customer_id", "left")
        .select(
            "customer_id",
            normalise_text("name").alias("name"),
            phone_key("phone_number").alias("phone"),
            normalise_text("address").alias("address"),
            "customer_type",
            F.col("area_id").cast("string").alias("area"),
        )
        .distinct()
        .withColumn("version", F.monotonically_increasing_id())
    )


def _shared_phone_patterns(records: DataFrame) -> DataFrame:
    """Return each `phone` with every single-digit wildcard `pattern` that it shares with another phone.

    Phones that differ by one digit have one identical half, so they are partitioned by half before the
    patterns are generated.
    """
    phones, phone_count = materialize_with_count(
        complete_rows(records.select("phone")).distinct()
    )
    midpoint = PHONE_DIGITS // 2
    half_exprs = [
        f"1, {midpoint}, substring(phone, {midpoint + 1})",
        f"{midpoint + 1}, {PHONE_DIGITS}, left(phone, {midpoint})",
    ]
    return (
        repartition_by_key(
            phones.selectExpr("phone", stack("first, last, kept", half_exprs)),
            len(half_exprs) * phone_count,
            "first",
            "kept",
        )
        .selectExpr("*", "explode(sequence(first, last)) AS place")
        .withColumn("pattern", F.overlay("phone", F.lit("?"), "place"))
        .selectExpr(
            "phone",
            "pattern",
            "count(*) OVER (PARTITION BY pattern, first, kept) AS phones",
        )
        .where("phones > 1")
        .drop("phones")
    )


def _assign_blocks(records: DataFrame) -> DataFrame:
    """Return one row per `version` and `block`, blocking on exact identity fields and on similar phones and names.

    `field` is the identity field that the blocking key is derived from.
    """

    def blocking_key(kind: str, *keys: Column | str) -> Column:
        return F.xxhash64(F.lit(kind), *keys).alias("block")

    exact_blocks = [
        (field, complete_rows(records, field).select("*", blocking_key(field, field)))
        for field in IDENTITY_FIELDS
    ]
    similar_phones = materialize(
        _shared_phone_patterns(records).select(
            blocking_key("like phone", "pattern"), "phone"
        )
    )

    names = materialize(
        complete_rows(records, "name").groupBy("name").agg(F.min("version").alias("id"))
    )
    name_pairs = find_similar_pairs(
        names.selectExpr("id", "'' AS block", "name AS text")
    )
    pair_members = name_pairs.select(
        blocking_key("like name", "low", "high"),
        F.explode(F.array("low", "high")).alias("id"),
    )
    similar_names = materialize(pair_members.join(names, "id").drop("id"))
    fuzzy_blocks = [
        ("phone", records.join(similar_phones, "phone")),
        ("name", records.join(similar_names, "name")),
    ]
    return union_all(
        df.select("version", "block", F.lit(field).alias("field"))
        for field, df in [*exact_blocks, *fuzzy_blocks]
    )


def _split_oversized_blocks(members: DataFrame) -> DataFrame:
    """Sub-block versions on each pair of their oversized blocks from different fields, and on all identity fields.

    Versions that also share a block within the size limit are paired in that block.
    """
    block_pairs = (
        members.alias("a")
        .join(members.alias("b"), "version")
        .where("a.field < b.field")
    )
    exact_blocks = members.select(
        F.xxhash64(F.to_json(F.struct(*IDENTITY_FIELDS))), "version"
    ).distinct()
    return block_pairs.select(
        F.xxhash64("a.block", "b.block").alias("block"), "version"
    ).union(exact_blocks)


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return version pairs (`low`, `high`) that share a block.

    Pairs with the same address and similar names are included regardless of block size.
    """
    members, splits = materialize(_assign_blocks(records)), []
    for field in SUB_BLOCKING_FIELDS:
        oversized_blocks, oversized_count = materialize_with_count(
            members.groupBy("block").count().where(F.col("count") > CROWDED_BLOCK)
        )
        if not oversized_count:
            break
        oversized_members = lookup_join(
            members, oversized_blocks, "block", how="left_semi"
        )
        if not splits:
            oversized_members = materialize(
                lookup_join(oversized_members, records, "version", how="inner")
            )
            splits.append(materialize(_split_oversized_blocks(oversized_members)))
        splits.append(lookup_join(members, oversized_blocks, "block", how="left_anti"))
        members = materialize(
            oversized_members.withColumn("block", F.xxhash64("block", field))
        )
    blocks = union_all(
        split.selectExpr("block", "version AS item") for split in [members, *splits]
    )
    within_block_pairs = pairs_in_groups(blocks, "block")
    names_by_address = complete_rows(
        records.selectExpr("version AS id", "address AS block", "name AS text")
    )
    return union_all(
        pairs.select("low", "high")
        for pairs in (within_block_pairs, find_similar_pairs(names_by_address))
    ).distinct()


def _sample_random_pairs(records: DataFrame) -> DataFrame:
    """Sample about one pseudo-random version pair (`low`, `high`) per record."""
    hashed = records.select("version", F.xxhash64("customer_id", *_FIELDS).alias("lot"))
    lagged = (
        OrderedGroups.of(hashed, [], ["lot", "version"])
        .with_scans(before=lag_row("version"))
        .rows
    )
    return complete_rows(lagged.selectExpr("before.version AS low", "version AS high"))


def _agreement(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    level = F.when(a.isNull() | b.isNull(), "missing").when(a == b, "same")
    if MAX_EDIT_DISTANCES[field]:
        level = level.when(
            F.levenshtein(a, b, MAX_EDIT_DISTANCES[field]) >= 0, "similar"
        )
    return level.otherwise("different")


def _compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """For each customer pair, return the best agreement level of each field across their paired versions."""
    for side, version_column in zip("ab", ("low", "high")):
        attributes = records.select(
            F.col("version").alias(version_column),
            F.struct("customer_id", *_FIELDS).alias(side),
        )
        pairs = pairs.join(attributes, version_column)
    id_columns = ("a.customer_id", "b.customer_id")
    ranked_levels = F.lit([*AGREEMENT_LEVELS, "missing"])
    ranks = {
        field: F.min(F.array_position(ranked_levels, _agreement(field))).cast("int")
        for field in _FIELDS
    }
    return (
        pairs.where("a.customer_id != b.customer_id")
        .groupBy(
            F.least(*id_columns).alias("customer_a"),
            F.greatest(*id_columns).alias("customer_b"),
            "random",
        )
        .agg(
            *(
                F.element_at(ranked_levels, rank).alias(field)
                for field, rank in ranks.items()
            )
        )
    )


def _estimate_match_weights(comparisons: DataFrame) -> dict[str, dict[str, float]]:
    """Estimate the log likelihood ratio for each field and agreement level. Missing values carry no weight."""
    match_conditions = {
        field: _SAME_RESIDENT if field == "phone" else _SAME_PHONE for field in _FIELDS
    }
    field_exprs = [
        f"'{field}', {field}, {condition}"
        for field, condition in match_conditions.items()
    ]
    level_counts = (
        comparisons.selectExpr("random", stack("field, level, trusted", field_exprs))
        .where(F.col("level").isin(*AGREEMENT_LEVELS))
        .groupBy("field", "level")
        .agg(F.expr("count_if(trusted AND NOT random)"), F.count_if("random"))
        .take(len(_FIELDS) * len(AGREEMENT_LEVELS))
    )
    # Additive smoothing: start every count at 0.5 so that unseen levels have a small, non-zero probability.
    matches, non_matches = (
        defaultdict(lambda: dict.fromkeys(AGREEMENT_LEVELS, 0.5)) for _ in range(2)
    )
    for field, level, match_count, non_match_count in level_counts:
        matches[field][level] += match_count
        non_matches[field][level] += non_match_count

    def level_probability(counts: dict[str, float], level: str) -> float:
        return counts[level] / sum(counts.values())

    def compute_weights(field: str) -> dict[str, float]:
        log_ratios = (
            math.log(
                level_probability(matches[field], level)
                / level_probability(non_matches[field], level)
            )
            for level in AGREEMENT_LEVELS
        )
        # Non-matches agree too rarely to rank the levels reliably, so cap each weight at that of the better levels.
        return dict(zip(AGREEMENT_LEVELS, accumulate(log_ratios, min)))

    return {field: compute_weights(field) for field in _FIELDS}


def score_customer_pairs(customers: DataFrame, leads: DataFrame) -> DataFrame:
    """Return candidate duplicates with their `match_probability` and `advice` (merge, review or keep_apart).

    Candidates have the same address, or a similar phone or name, in any version. The output includes the
    agreement level for each of these fields.
    """
    records, record_count = materialize_with_count(
        _build_customer_versions(customers, leads)
    )
    pairs = (
        _generate_candidate_pairs(records)
        .selectExpr("*", "false AS random")
        .union(_sample_random_pairs(records).selectExpr("*", "true"))
    )
    comparisons = materialize(_compare_pairs(pairs, records))
    candidates = comparisons.where("NOT random")
    confident_match_count = candidates.where(
        f"{_SAME_PHONE} OR {_SAME_RESIDENT}"
    ).count()
    log_odds = F.lit(
        math.log((confident_match_count + 1) / (math.comb(record_count, 2) + 1))
    )
    for field, weights in _estimate_match_weights(comparisons).items():
        weight_exprs = [
            F.when(F.col(field) == level, weight) for level, weight in weights.items()
        ]
        log_odds += F.coalesce(*weight_exprs, F.lit(0.0))

    probability = F.col("match_probability")
    advice = F.when(probability >= MERGE_FROM, "merge").when(
        probability >= REVIEW_FROM, "review"
    )
    return candidates.select(
        "customer_a",
        "customer_b",
        *[
            F.col(field).alias(f"{field}_agreement")
            for field in ("name", "phone", "address")
        ],
        (1 / (1 + F.exp(-log_odds))).alias("match_probability"),
    ).withColumn("advice", advice.otherwise("keep_apart"))
