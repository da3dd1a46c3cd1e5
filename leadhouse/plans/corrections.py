"""Reprocess quarantined rows using back-office corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.constraints import filter_valid_rows, filter_invalid_rows
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.versions import keep_first
from leadhouse.plans.facts import Feed, filter_new_or_updated, write_facts
from leadhouse.scratch import materialize, materialize_with_count
from leadhouse.sources.warehouse import Warehouse

NEW_VALUE_PREFIX = "new_"


def apply_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the non-null `new_` values from each row's highest `correction_id`, and add that id as a column.

    Corrections are matched to rows by a null-safe join on all other correction columns.
    """
    value_cols = [
        name for name in corrections.columns if name.startswith(NEW_VALUE_PREFIX)
    ]
    join_keys = [
        name
        for name in corrections.columns
        if name not in (*value_cols, "correction_id")
    ]
    updates = {
        name.removeprefix(NEW_VALUE_PREFIX): F.coalesce(
            name, name.removeprefix(NEW_VALUE_PREFIX)
        )
        for name in value_cols
    }
    latest_corrections = keep_first(corrections, join_keys, ["correction_id DESC"])
    return (
        lookup_join(df, latest_corrections, *join_keys)
        .withColumns(updates)
        .drop(*value_cols)
    )


def reload_quarantine(
    warehouse: Warehouse, feed: Feed, corrections: DataFrame
) -> DataFrame:
    """Load quarantined rows that pass validation after correction, and return one result per quarantined row.

    Watermarks are ignored. Existing leads are overwritten only by a newer version, and existing sales never are.
    `outcome` is either "refused", with the failing columns in `refused_columns`, or the load result for the
    row's id: inserted, overwritten or unchanged.

    Rejected rows keep their original values, with an updated reason, so later corrections can still match them
    and the reload is idempotent. Facts are written before the quarantine, so an interrupted run loses no rows.
    """
    quarantine = warehouse[feed.quarantine]
    facts = warehouse[feed.facts]
    quarantined = quarantine.read().drop("reason")
    corrected = materialize(
        apply_corrections(
            quarantined.withColumn("as_arrived", F.struct("*")), corrections
        )
    )
    valid_rows = filter_valid_rows(corrected, feed.rules).drop(
        "batch", "as_arrived", "correction_id"
    )
    prepared = materialize(feed.prepare(valid_rows, None))
    existing = facts.read_near(prepared)
    changes, change_count = materialize_with_count(
        filter_new_or_updated(existing, prepared, feed)
    )
    if change_count:
        write_facts(warehouse, feed, changes)
    quarantine.replace(
        filter_invalid_rows(corrected, feed.rules).select("as_arrived.*", "reason")
    )

    invalid_cols = F.concat_ws(
        ",", *(F.when(F.expr(rule.broken), rule.column) for rule in feed.rules)
    )
    load_results = changes.select(F.col(*feed.facts.key).alias("id"), "was_stored")
    return lookup_join(corrected, load_results, "id").select(
        "id",
        "imported_on",
        "correction_id",
        F.nullif(invalid_cols, F.lit("")).alias("refused_columns"),
        F.when(invalid_cols != "", "refused")
        .when(F.col("was_stored"), "overwritten")
        .when(~F.col("was_stored"), "inserted")
        .otherwise("unchanged")
        .alias("outcome"),
    )
