"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.ordered import OrderedGroups, forward_fill
from leadhouse.operators.shaping import union_all
from leadhouse.scratch import materialize_with_count

# About 100 MB as a broadcast set of ids.
MAX_BROADCAST_KEYS = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame, parents: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join each row to its parent, for cases where both sides can be large and the join key skewed.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. Parents
    that were just aggregated to one row per key are already partitioned by it, so a plain join would skip
    that shuffle and leave the hot key in one task. Null-safe equality partitions differently, which forces
    the shuffle and also provides the runtime size statistics needed to broadcast a small parent table.
    """
    return join_null_safe(rows, parents, keys, how)


def prefilter(rows: DataFrame, key: str, filter_keys: DataFrame) -> DataFrame:
    """Keep the rows whose `key` is in the single-column `filter_keys`, using a broadcast to avoid a shuffle.

    This is only an optimization for a later join. If there are too many keys to broadcast, all rows are returned.
    """
    keys, key_count = materialize_with_count(filter_keys.toDF(key).distinct())
    return (
        rows.join(F.broadcast(keys), key, "left_semi")
        if key_count <= MAX_BROADCAST_KEYS
        else rows
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_id: str,
    event_time: str,
    state_time: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, or to nulls if there is none.

    Each state must have a unique, non-null (key, time). Both sides are unioned into one timeline per key
    and states are forward-filled, so the work is linear however many events and states a key has.
    """
    state = F.struct(*[name for name in states.columns if name != key])
    timeline = union_all(
        [
            events.withColumns({"_at": F.col(event_time), "_is_event": F.lit(True)}),
            states.select(
                key,
                F.col(state_time).alias("_at"),
                F.lit(False).alias("_is_event"),
                state.alias("_state"),
            ),
        ]
    )
    groups = OrderedGroups.of(timeline, [key], ["_at", "_is_event", event_id])
    filled = groups.with_scans(_in_force=forward_fill("_state")).rows
    return filled.where("_is_event").select(*events.columns, "_in_force.*")
