"""Keyed merges of a batch into a table. Keys must be unique within a batch; key comparison is null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.joins import MAX_BROADCAST_KEYS, join_null_safe
from leadhouse.scratch import materialize_with_count


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return join_null_safe(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`."""
    return join_null_safe(left, right.select(*keys), keys, "left_anti")


def find_conflicting_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch keys that already exist in `target` or are duplicated within the batch.

    Only the key columns are shuffled. A batch too large to broadcast may still have few conflicting keys,
    which can then be used to filter either side without shuffling the remaining rows.
    """
    all_keys = batch.selectExpr(*keys, "true AS _arrived").union(
        target.selectExpr(*keys, "false")
    )
    flagged_keys = all_keys.groupBy(*keys).agg(
        F.expr("count(*) > 1 AND bool_or(_arrived) AS _contested")
    )
    conflicts, conflict_count = materialize_with_count(
        flagged_keys.where("_contested").select(*keys)
    )
    return F.broadcast(conflicts) if conflict_count <= MAX_BROADCAST_KEYS else conflicts


def filter_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key does not exist in `target`.

    An anti join can broadcast only its right side, which here is the large table. Semi-joining the target
    to the batch first lets Spark broadcast a small batch and scan the table without shuffling it.
    """
    return anti_join(batch, semi_join(target, batch, keys), keys)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows with new keys and update existing ones, even with null values. No rows are deleted.

    Columns missing from the batch keep their existing value, and are null in inserted rows.
    """
    batch_columns = set(batch.columns)
    missing_columns = [name for name in target.columns if name not in batch_columns]
    updates = (
        join_null_safe(batch, target.select(*keys, *missing_columns), keys, "left")
        if missing_columns
        else batch
    )
    return anti_join(target, batch, keys).union(updates.selectExpr(*target.columns))


def classify_merge_actions(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `merge_action` to each row of `after`: inserted, updated or unchanged relative to `before`."""
    values = F.struct(*[name for name in after.columns if name not in keys])
    joined = join_null_safe(
        after, before.select(*keys, values.alias("_before")), keys, "left"
    )
    action = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == values, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("merge_action", action).drop("_before")
