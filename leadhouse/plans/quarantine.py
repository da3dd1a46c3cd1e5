"""Quarantine rows that fail validation so that they can be corrected and reloaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.errors import InvalidRowsError
from leadhouse.operators.constraints import (
    Rule,
    filter_valid_rows,
    raise_if_not_empty,
    filter_invalid_rows,
)
from leadhouse.operators.merge import anti_join
from leadhouse.sources.tables import Table


def set_aside(quarantine: Table, rows: DataFrame, batch: str) -> int:
    """Quarantine rows that already have a `reason` column. Rerunning a batch replaces its previous output."""
    return quarantine.append(rows.withColumn("batch", F.lit(batch)), batch)


def screen(
    rows: DataFrame,
    rules: Sequence[Rule],
    quarantine: Table,
    batch: str,
    refuse_batch: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Quarantine invalid rows and return the valid ones. Nothing is written if all rows are valid.

    With `refuse_batch`, invalid rows raise `InvalidRowsError` after they are quarantined. With `reread`, the
    batch may overlap earlier batches, and rows that are already quarantined are not written again.
    """
    rejected = filter_invalid_rows(rows, rules)
    newly_rejected = (
        anti_join(rejected, quarantine.read(), rows.columns) if reread else rejected
    )
    if not newly_rejected.isEmpty():
        quarantine.append(
            newly_rejected.withColumn("batch", F.lit(batch)), None if reread else batch
        )
    if refuse_batch:
        reasons = rejected.select(rows.columns[0], "reason")
        raise_if_not_empty(
            reasons,
            InvalidRowsError,
            f"batch {batch} has rows in {quarantine.spec.name}",
        )
    return filter_valid_rows(rows, rules)


def land_batch(
    table: Table, rows: DataFrame, rules: Sequence[Rule], quarantine: Table, batch: str
) -> None:
    """Append a batch's valid rows to a source table and quarantine the rest. Idempotent per batch."""
    table.append(screen(rows, rules, quarantine, batch), batch)
