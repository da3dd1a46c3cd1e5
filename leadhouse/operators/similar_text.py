"""Exact similarity self-join for strings within edit distance 2, avoiding all-pairs comparison per block.

Split the shorter string of a matching pair into three segments. Two edits affect at most two of them, so the
third appears unchanged, at a known offset, in the longer string. Strings are therefore compared only within
buckets keyed by an unedited segment, following Li, Deng, Wang and Feng, "Pass-Join", 2011. A bucket that is
still oversized, e.g. when many names share a prefix, is split recursively on its two edited segments.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.joins import lookup_join
from leadhouse.operators.pairs import (
    TASK_ROWS,
    repartition_by_key,
    build_tiles,
    explode_tile_pairs,
)
from leadhouse.operators.shaping import literal_rows, union_all
from leadhouse.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1
# Stop splitting a bucket once it needs at most this many comparisons per text.
COMPARISONS_PER_TEXT = 16

# All placements of two edits: the length increase, the two edited segments, and how far the first edit
# shifts the characters between them. Adjacent segments have no characters between them, and also cover
# the case of two edits in one segment.
_EDIT_PATTERNS = [
    (length_diff, first, second, shift)
    for length_diff in range(MAX_EDITS + 1)
    for first, second in combinations(range(SEGMENTS), 2)
    for shift in (
        [0]
        if second == first + 1
        else [s for s in (-1, 0, 1) if abs(length_diff - s) <= 1]
    )
]
_ENTRY_COLUMNS = ("spelling", "text", "size", "shorter", "bucket")
# Two entries that are both flagged `shorter` join in both directions, so compare only one direction.
_MATCH_CONDITION = f"""if(shorter, partner.spelling < spelling, partner.spelling != spelling)
    AND levenshtein(partner.text, text, {MAX_EDITS}) >= 0"""


def find_similar_pairs(records: DataFrame) -> DataFrame:
    """Return `low`, `high` and `distance` for each pair of records in a block within `MAX_EDITS` edits.

    `records` must have a unique `id` column, plus `block` and `text`.
    """
    records = materialize(records)
    multi_record_blocks = (
        records.groupBy("block").count().where("count > 1").select("block")
    )
    records = lookup_join(records, multi_record_blocks, "block", how="left_semi")
    spellings = materialize(
        records.groupBy("block", "text").agg(
            F.min("id").alias("spelling"), F.count("*").alias("group_size")
        )
    )
    exact_matches = spellings.where("group_size > 1").selectExpr(
        "spelling AS spelling_a", "spelling AS spelling_b"
    )
    tile_pairs = materialize(
        _generate_candidate_pairs(spellings).unionByName(exact_matches)
    )
    candidate_ids = tile_pairs.selectExpr(
        "explode(array(spelling_a, spelling_b)) AS spelling"
    ).distinct()
    candidates = spellings.join(candidate_ids, "spelling", "left_semi")
    tiles = materialize(
        build_tiles(
            lookup_join(records, candidates, "block", "text", how="inner"),
            "id",
            "spelling",
            "block",
            "text",
        )
    )
    for side in "ab":
        tile_pairs = tile_pairs.join(
            tiles.toDF(*[f"{name}_{side}" for name in tiles.columns]),
            f"spelling_{side}",
        )
    matches = (
        tile_pairs.where(
            "block_a = block_b AND (spelling_a != spelling_b OR tile_a <= tile_b)"
        )
        .selectExpr(
            "members_a",
            "members_b",
            "spelling_a = spelling_b AND tile_a = tile_b AS same_tile",
            f"levenshtein(text_a, text_b, {MAX_EDITS}) AS distance",
        )
        .where("distance >= 0")
    )
    return explode_tile_pairs(matches, "distance")


def _generate_candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Return distinct (`spelling_a`, `spelling_b`) candidates, a superset of the matching pairs."""
    # Each entry represents a spelling as the longer side of a pair and, if `shorter` is set, also as the
    # shorter side. `size` is the length of the shorter side.
    entries = spellings.selectExpr(
        "*", f"explode(sequence(0, {MAX_EDITS})) AS growth"
    ).selectExpr(
        "spelling",
        "text",
        "length(text) - growth AS size",
        "growth = 0 AS shorter",
        "xxhash64(block, length(text) - growth) AS bucket",
    )
    final_entry_dfs, pair_dfs = [], []
    while True:
        candidates = lookup_join(
            entries, _find_candidate_buckets(entries), "bucket", how="inner"
        )
        entries, (oversized_count,) = materialize_with_metrics(
            candidates, "count_if(crowded)"
        )
        final_entry_dfs.append(entries.where("NOT crowded"))
        if not oversized_count:
            break
        pairs, entries = _refine_oversized_buckets(
            entries.where("crowded").select(*_ENTRY_COLUMNS), oversized_count
        )
        pair_dfs.append(pairs)

    entries = union_all(final_entry_dfs)
    partners = entries.where("shorter").selectExpr(
        "bucket", "struct(spelling, text) AS partner"
    )
    pair_dfs.append(
        entries.join(partners, "bucket")
        .where(_MATCH_CONDITION)
        .selectExpr("spelling AS a", "partner.spelling AS b")
    )
    return (
        union_all(pair_dfs)
        .selectExpr("least(a, b) AS spelling_a", "greatest(a, b) AS spelling_b")
        .distinct()
    )


def _oversized_bucket_sql() -> str:
    """Return SQL for the `crowded` flag: the bucket is oversized and its strings are long enough to split.

    Expects the bucket's entry count in `texts` and its count of `shorter` entries in `shorter_texts`.
    """
    comparisons = "double(shorter_texts) * texts"
    return f"{comparisons} > {COMPARISONS_PER_TEXT} * (shorter_texts + texts) AND size > {MAX_EDITS} AS crowded"


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return buckets that can pair two distinct spellings, flagging those to split as `crowded`."""
    return (
        entries.groupBy("bucket")
        .agg(
            F.expr("count_if(shorter) AS shorter_texts"),
            F.expr("count(*) AS texts"),
            F.expr("min(spelling) != max(spelling) AS mixed"),
            F.max("size").alias("size"),
        )
        .where("shorter_texts > 0 AND mixed")
        .selectExpr("bucket", _oversized_bucket_sql())
    )


def _refine_oversized_buckets(
    oversized_entries: DataFrame, entry_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets twice and return the matching (`a`, `b`) pairs and the unresolved entries.

    The second split generates most of the entries, so it runs after the shuffle and its output is compared within
    each partition. Buckets stay unresolved if they are too large for one task, too short to split, or still oversized.
    """
    entries = _split_entries(
        repartition_by_key(oversized_entries, entry_count, "spelling")
    )
    deferred_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.expr(f"count(*) > {TASK_ROWS} OR min(size) <= {MAX_EDITS} AS unfit"))
        .where("unfit")
        .select("bucket")
    )
    eligible = lookup_join(entries, deferred_buckets, "bucket", how="left_anti")
    window = "OVER (PARTITION BY bucket, parent)"
    compared = materialize(
        _split_entries(
            repartition_by_key(
                eligible, entry_count * len(_EDIT_PATTERNS) // (MAX_EDITS + 1), "bucket"
            )
        )
        .selectExpr(
            "*",
            f"count_if(shorter) {window} AS shorter_texts",
            f"count(*) {window} AS texts",
        )
        .where("shorter_texts > 0 AND texts > 1")
        .selectExpr("*", _oversized_bucket_sql())
        .selectExpr(
            "*",
            f"collect_list(if(shorter AND NOT crowded, struct(spelling, text), NULL)) {window} AS near",
        )
        .withColumn("partner", F.explode_outer("near"))
        .where(f"crowded OR {_MATCH_CONDITION}")
        .selectExpr(*_ENTRY_COLUMNS, "crowded", "partner.spelling AS b")
    )
    unresolved_dfs = [compared.where("crowded")]
    if not deferred_buckets.isEmpty():
        unresolved_dfs.append(
            lookup_join(entries, deferred_buckets, "bucket", how="left_semi")
        )
    pairs = compared.where("NOT crowded").selectExpr("spelling AS a", "b")
    return pairs, union_all(df.select(*_ENTRY_COLUMNS) for df in unresolved_dfs)


def _split_entries(entries: DataFrame) -> DataFrame:
    """Expand each entry into one row per applicable edit pattern.

    The unedited segment is hashed with the `parent` bucket into the new key, and the edited segments become `text`.
    """
    edit_patterns = literal_rows(
        entries.sparkSession,
        _EDIT_PATTERNS,
        "growth int, first int, second int, shift int",
    )
    # Offsets that delimit the substrings before, within and after each of the two edited segments.
    offsets = [
        "0",
        f"size * first DIV {SEGMENTS}",
        f"size * (first + 1) DIV {SEGMENTS} + shift",
        f"size * second DIV {SEGMENTS} + shift",
        f"size * (second + 1) DIV {SEGMENTS} + growth",
        "size + growth",
    ]
    parts = [
        f"substring(text, int({start} + 1), int({end} - ({start})))"
        for start, end in zip(offsets, offsets[1:])
    ]
    with_length_diff = entries.withColumn("growth", F.expr("length(text) - size"))
    return with_length_diff.join(F.broadcast(edit_patterns), "growth").selectExpr(
        "spelling",
        f"concat({', '.join(parts[1::2])}) AS text",
        f"int({offsets[2]} - ({offsets[1]}) + {offsets[4]} - ({offsets[3]}) - growth) AS size",
        "shorter AND shift = 0 AS shorter",
        "bucket AS parent",
        f"xxhash64(bucket, first, second, {', '.join(parts[::2])}) AS bucket",
    )
