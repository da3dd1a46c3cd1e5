"""Test relational operators on small DataFrames."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadhouse.operators import merge
from leadhouse.operators.constraints import (
    ChildTable,
    find_duplicate_keys,
    find_orphan_keys,
)
from leadhouse.operators.joins import as_of_join
from leadhouse.operators.quantiles import value_distribution, median, percentile
from leadhouse.operators.sampling import stratified_sample
from leadhouse.operators.shaping import conform_to_schema, literal_rows
from leadhouse.operators.spans import totals_per_step
from leadhouse.operators.versions import keep_first
from tests.comparing import assert_same_rows


def test_keep_first_breaks_ties_by_smallest_row_including_unselected_columns(spark):
    rows = [
        (1, 5, None, "a"),
        (1, 5, float("nan"), "b"),
        (1, 5, 9.0, "c"),
        (1, 4, 0.0, "d"),
        (2, None, 1.0, "e"),
    ]
    versions = literal_rows(spark, rows, "id int, clock int, amount double, tag string")
    for num_partitions in (1, 4):
        deduplicated = keep_first(
            versions.repartition(num_partitions), ["id"], ["clock DESC"], ["tag"]
        )
        assert_same_rows(deduplicated, [(1, "c"), (2, "e")])


def test_upsert_overwrites_with_nulls_and_preserves_columns_missing_from_batch(spark):
    target = literal_rows(
        spark,
        [(1, "old", "note"), (2, "stays", None)],
        "id int, label string, note string",
    )
    batch = literal_rows(spark, [(1, None), (3, "new")], "id int, label string")
    merged = merge.upsert(target, batch, ["id"])
    assert_same_rows(merged, [(1, None, "note"), (2, "stays", None), (3, "new", None)])
    assert_same_rows(merge.upsert(merged, batch, ["id"]), merged)
    actions = merge.classify_merge_actions(target, merged, ["id"]).select(
        "id", "merge_action"
    )
    assert_same_rows(actions, [(1, "updated"), (2, "unchanged"), (3, "inserted")])


def test_conform_to_schema_raises_on_cast_overflow(spark):
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        conform_to_schema(
            literal_rows(spark, [(2**31,)], "budget bigint"), "budget int"
        ).collect()


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    df = literal_rows(
        spark,
        [(1, "a"), (2, None), (2, None), (3, "a"), (3, "A"), (None, "a")],
        "id int, v string",
    )
    assert_same_rows(
        find_duplicate_keys(df, "id"), [(2, 2, 1), (3, 2, 2), (None, 1, 1)]
    )


def test_find_orphan_keys_checks_each_foreign_key_against_its_parent_table(spark):
    child = literal_rows(spark, [(1, 1), (2, 1), (None, 2)], "x int, y int")
    parents = {
        "xs": literal_rows(spark, [(1,), (None,)], "k int"),
        "ys": literal_rows(spark, [(2,)], "k int"),
    }
    orphans = find_orphan_keys(
        [ChildTable("child", child, {"x": "xs", "y": "ys"})], parents
    )
    assert_same_rows(orphans, [("child", "x", 2, 1), ("child", "y", 1, 2)])


def test_as_of_join_returns_effective_state_even_if_null(spark):
    states = literal_rows(
        spark,
        [(1, 10, "a"), (1, 20, None), (2, 10, "z")],
        "key int, since int, state string",
    )
    event_rows = [(1, 1, 9), (2, 1, 10), (3, 1, 25), (4, 1, None), (5, None, 30)]
    events = literal_rows(spark, event_rows, "id int, key int, at int")
    joined = as_of_join(events, states, "key", "id", "at", "since").select(
        "id", "since", "state"
    )
    assert_same_rows(
        joined,
        [
            (1, None, None),
            (2, 10, "a"),
            (3, 20, None),
            (4, None, None),
            (5, None, None),
        ],
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(30) for _ in range(size)]
        for size in (1, 2, 5, 10, 100, 101)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    distribution = value_distribution(
        literal_rows(spark, rows, "key int, amount int"), ["key"], "amount"
    )
    assert_same_rows(
        distribution.groupBy("key").agg(median(), percentile(90)),
        [
            (n, float(statistics.median(values)), sorted(values)[(9 * n - 1) // 10])
            for n, values in groups.items()
        ],
    )


def test_totals_per_step_sums_overlapping_intervals_and_omits_gaps(spark):
    spans = [
        (None, 1, 3, 5),
        (None, 2, 3, -5),
        (None, 6, 7, 1),
        (None, 9, 9, 1),
        (1, 2, 3, 8),
    ]
    totals = totals_per_step(
        literal_rows(spark, spans, "key int, step int, until int, amount int"),
        ["key"],
        "step",
        "until",
        ["amount"],
    )
    assert_same_rows(totals, [(None, 1, 5), (None, 2, 0), (None, 6, 1), (1, 2, 8)])


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    df = spark.range(30_003).selectExpr(
        "id", "CASE WHEN id < 30000 THEN 'large' END AS stratum"
    )

    def collect_sample(population):
        sample = stratified_sample(
            population, ["stratum"], "id", lambda size: F.greatest(size / 100, F.lit(5))
        )
        return sorted(sample.collect())

    sample = collect_sample(df)
    assert Counter((row.stratum, row.stratum_size) for row in sample) == {
        ("large", 30_000): 300,
        (None, 3): 3,
    }
    assert 0.4 < sum(row.id < 15_000 for row in sample) / 300 < 0.6
    assert collect_sample(df.repartition(3)) == sample
