"""Two-phase fact table load: stage a validated batch, then publish it.

Staging does not modify dimension or fact tables. Publishing reads only the staging table and is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.errors import DuplicateKeyError
from leadhouse.operators.constraints import (
    Rule,
    filter_valid_rows,
    any_violation_sql,
    raise_if_not_empty,
)
from leadhouse.operators.merge import semi_join
from leadhouse.operators.versions import latest_lead_rows, latest_sale_rows
from leadhouse.plans import cleaning, extract
from leadhouse.plans.extract import Source
from leadhouse.plans.quarantine import screen
from leadhouse.schema import TableSpec
from leadhouse.scratch import materialize_with_metrics
from leadhouse.session import run_in_parallel
from leadhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadOptions:
    """Load settings. Each `fail_` option raises before any dimension or fact is written."""

    # Fail if the batch has invalid rows, instead of loading the valid ones.
    fail_on_invalid_rows: bool = False
    # Fail if the batch has a sale that is already stored, instead of skipping that sale.
    fail_on_stored_sales: bool = False
    # Fail if the batch has an orphaned foreign key, instead of reporting it.
    fail_on_orphans: bool = False
    # Placeholder for null strings, for downstream consumers that expect one.
    null_text: str | None = None
    # Days to look back from the watermarks to recover late-arriving rows. When set, a stored lead is replaced
    # only by a newer version. Otherwise, extracted leads always overwrite stored ones.
    look_back_days: int | None = None

    def __post_init__(self) -> None:
        if (self.look_back_days or 0) < 0:
            raise ValueError("look_back_days cannot be negative")


LENIENT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class Feed:
    """Configuration for loading one source table into one fact table."""

    facts: TableSpec
    staging: TableSpec
    quarantine: TableSpec
    rules: Sequence[Rule]
    # Maps each source watermark column to the SQL aggregate that computes its watermark from the fact table.
    clocks: Mapping[str, str]
    # Takes the valid rows and the null string placeholder, and returns one staging row per id.
    prepare: Callable[[DataFrame, str | None], DataFrame]
    append_only: bool


def _prepare_leads(accepted: DataFrame, null_text: str | None) -> DataFrame:
    return cleaning.clean_leads(latest_lead_rows(accepted), null_text)


def _prepare_sales(accepted: DataFrame, null_text: str | None) -> DataFrame:
    return cleaning.to_sale_facts(
        cleaning.clean_sales(latest_sale_rows(accepted), null_text)
    )


LEADS = Feed(
    facts=schema.FCT_LEADS,
    staging=schema.STG_LEADS,
    quarantine=schema.REJECTED_LEADS,
    rules=cleaning.LEAD_RULES,
    clocks=extract.LEAD_WATERMARK_EXPRS,
    prepare=_prepare_leads,
    append_only=False,
)
SALES = Feed(
    facts=schema.FCT_SALES,
    staging=schema.STG_SALES,
    quarantine=schema.REJECTED_SALES,
    rules=cleaning.SALE_RULES,
    clocks=extract.SALE_WATERMARK_EXPRS,
    prepare=_prepare_sales,
    append_only=True,
)


class BatchCounts(NamedTuple):
    """Extracted, rejected and staged row counts for one table's batch."""

    table_name: str
    extracted: int
    rejected: int
    staged: int


class ExtractedBatch(NamedTuple):
    """New source rows with their total and invalid row counts."""

    rows: DataFrame
    row_count: int
    rejected: int


def progress(warehouse: Warehouse, feed: Feed) -> extract.LoadProgress:
    """Return the row count and watermarks of a feed's fact table."""
    return extract.get_load_progress(
        warehouse[feed.facts].read(), feed.clocks, warehouse.memory(feed.facts.name)
    )


def source_files(
    warehouse: Warehouse, feed: Feed, scan: DataFrame, through: date | None = None
) -> Source:
    """Build a feed's Parquet source as of `through` (inclusive), pruning import dates with no new rows."""
    return extract.parquet_source(
        scan, feed.clocks, warehouse.memory(f"{feed.facts.name}-source"), through
    )


def extract_batch(
    warehouse: Warehouse, feed: Feed, source: Source, look_back_days: int = 0
) -> ExtractedBatch:
    """Extract the source rows after the fact table's watermarks, applying any lookback.

    The batch is materialized once so that later steps do not rescan the source. An initial load covers the whole
    source and is not materialized.
    """
    stored_count, watermarks = progress(warehouse, feed)
    watermarks = extract.apply_lookback(watermarks, look_back_days)
    df = extract.filter_after_watermarks(source.candidates(watermarks), watermarks)
    metrics = ("count(*)", f"count_if({any_violation_sql(feed.rules)})")
    df, counts = (
        materialize_with_metrics(df, *metrics)
        if stored_count
        else (df, df.selectExpr(*metrics).first())
    )
    return ExtractedBatch(df, *counts)


def filter_new_or_updated(
    stored: DataFrame, prepared: DataFrame, feed: Feed
) -> DataFrame:
    """Return prepared facts with a new key or, for leads, a strictly later `updated_at`. `was_stored` flags updates."""
    join_keys = list(feed.facts.key)
    updated_at = (
        F.lit(None).cast("timestamp_ntz") if feed.append_only else F.col("updated_at")
    )
    existing = semi_join(stored, prepared, join_keys).select(
        *join_keys, F.struct(updated_at.alias("at")).alias("_stored")
    )
    # Compare structs so that null sorts before any timestamp.
    is_newer = F.struct(updated_at.alias("at")) > F.col("_stored")
    joined = prepared.join(existing, join_keys, "left").withColumn(
        "was_stored", F.col("_stored").isNotNull()
    )
    return joined.where(~F.col("was_stored") | is_newer).drop("_stored")


def stage_facts(
    warehouse: Warehouse,
    feed: Feed,
    source: Source,
    batch_id: str,
    options: LoadOptions = LENIENT_OPTIONS,
) -> tuple[BatchCounts, DataFrame]:
    """Extract, validate and clean a batch into the staging table, and return its counts and valid rows.

    Facts that are not allowed to overwrite their stored row are skipped. A batch with no valid rows leaves the
    staging table unchanged.
    """
    fact_table = warehouse[feed.facts]
    staging_table = warehouse[feed.staging]
    df, extracted_count, rejected_count = extract_batch(
        warehouse, feed, source, options.look_back_days or 0
    )
    accepted = filter_valid_rows(df, feed.rules)

    def write_staging() -> int:
        if extracted_count == rejected_count:
            return 0
        prepared = feed.prepare(accepted, options.null_text)
        if feed.append_only or options.look_back_days is not None:
            ids = accepted.select("id").distinct().toDF(*feed.facts.key)
            stored = fact_table.read_near(ids)
            if feed.append_only and options.fail_on_stored_sales:
                duplicate_keys = semi_join(stored.select(ids.columns), ids, ids.columns)
                raise_if_not_empty(
                    duplicate_keys,
                    DuplicateKeyError,
                    f"{feed.facts.name} already holds keys of batch {batch_id}",
                )
            prepared = filter_new_or_updated(stored, prepared, feed)
        return staging_table.replace(prepared)

    def quarantine_invalid_rows() -> None:
        if rejected_count:
            screen(
                df,
                feed.rules,
                warehouse[feed.quarantine],
                batch_id,
                options.fail_on_invalid_rows,
                reread=True,
            )

    staged_count, _ = run_in_parallel(
        warehouse.spark, write_staging, quarantine_invalid_rows
    )
    return (
        BatchCounts(feed.facts.name, extracted_count, rejected_count, staged_count),
        accepted,
    )


def write_facts(warehouse: Warehouse, feed: Feed, prepared: DataFrame) -> None:
    """Merge prepared facts into the fact table: leads are upserted, while sales are append-only."""
    if feed.append_only:
        warehouse[feed.facts].append_new(prepared)
    else:
        warehouse[feed.facts].upsert(prepared)


def publish_facts(warehouse: Warehouse, feed: Feed) -> None:
    """Merge the staged batch into the fact table."""
    write_facts(warehouse, feed, warehouse[feed.staging].read())


def load_facts(
    warehouse: Warehouse,
    feed: Feed,
    source: DataFrame | Source,
    batch_id: str,
    options: LoadOptions = LENIENT_OPTIONS,
) -> BatchCounts:
    """Run one incremental load of a single fact table, without loading its dimensions."""
    counts, _ = stage_facts(warehouse, feed, Source.of(source), batch_id, options)
    if counts.staged:
        publish_facts(warehouse, feed)
    return counts
