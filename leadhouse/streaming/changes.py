"""Incremental micro-batch processing: skip previously seen events and write only changed results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.merge import filter_new_rows, anti_join
from leadhouse.scratch import materialize_with_count
from leadhouse.sources.tables import Table


def process_new_events(
    events: Table, incoming: DataFrame, handler: Callable[[DataFrame], None]
) -> None:
    """Call `handler` with the incoming rows not yet in `events`, if any, then append them to that table.

    The append comes last so that a batch retried after a crash detects the same new rows.
    """
    new_events, count = materialize_with_count(
        filter_new_rows(
            incoming.distinct(), events.read_near(incoming), events.spec.key
        )
    )
    if count:
        handler(new_events)
        events.append(new_events)


def write_changes(
    table: Table, before: DataFrame, after: DataFrame, inserted: DataFrame | None = None
) -> None:
    """Replace the existing rows in `before` with `after` in a single write.

    Only partitions where the two differ are rewritten; insert-only changes are appended. Rows whose key is
    known to be new can be passed as `inserted` to include them in the same write without diffing them.
    """
    columns = table.spec.columns
    signed = after.selectExpr(*columns, "1 AS _sign").union(
        before.selectExpr(*columns, "-1")
    )
    net_counts = signed.groupBy(*columns).agg(F.sum("_sign").alias("_sign"))
    changes, count = materialize_with_count(net_counts.where("_sign != 0"))
    if not count and (inserted is None or inserted.isEmpty()):
        return
    if inserted is not None:
        changes = changes.union(inserted.selectExpr(*columns, "1"))
    added = changes.where("_sign > 0").drop("_sign")
    removed = changes.where("_sign < 0")
    if removed.isEmpty():
        table.append(added)
    else:
        partitions = table.slices_of(changes)
        table.replace(
            anti_join(table.read(partitions), removed, table.spec.key).union(added),
            partitions,
        )
