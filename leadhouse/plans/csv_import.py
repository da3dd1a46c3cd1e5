"""Import CSV exports of leads and sales, with line count reconciliation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.operators.shaping import literal_rows
from leadhouse.plans import setup
from leadhouse.plans.daily import load_warehouse
from leadhouse.plans.quarantine import set_aside
from leadhouse.schema import TableSpec
from leadhouse.session import run_in_parallel
from leadhouse.sources.csv_files import CsvFolder, parse_records
from leadhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CsvFeed:
    """Record schema of a CSV feed and the target tables for its parsed records and malformed lines."""

    record: str
    source: TableSpec
    quarantine: TableSpec
    facts: TableSpec


LEAD_FILES = CsvFeed(
    schema.LEAD_RECORD,
    schema.SOURCE_LEADS,
    schema.MALFORMED_LEAD_LINES,
    schema.FCT_LEADS,
)
SALE_FILES = CsvFeed(
    schema.SALE_RECORD_DDL,
    schema.SOURCE_SALES,
    schema.MALFORMED_SALE_LINES,
    schema.FCT_SALES,
)


class IngestResult(NamedTuple):
    """Parsed records, malformed lines and their counts. Both DataFrames include each line's source file."""

    records: DataFrame
    damaged: DataFrame
    record_count: int
    damaged_count: int


def ingest(
    warehouse: Warehouse, feed: CsvFeed, lines: DataFrame, imported_on: date, batch: str
) -> IngestResult:
    """Append parsed records to the source table and quarantine malformed lines.

    Re-ingesting a batch replaces it, so retries create no duplicates.
    """
    records, malformed = parse_records(lines, feed.record)
    counts = run_in_parallel(
        warehouse.spark,
        partial(
            warehouse[feed.source].append,
            records.withColumn("imported_on", F.lit(imported_on)),
            batch,
        ),
        partial(set_aside, warehouse[feed.quarantine], malformed, batch),
    )
    return IngestResult(records, malformed, *counts)


def first_import(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str,
    imported_on: date,
    line_sep: str | None = None,
) -> DataFrame:
    """Build a new warehouse from the files in the `leads` and `sales` subdirectories of `csv_dir`.

    Returns line counts per fact table: `malformed`, `not_extracted` (missing date), `rejected` (failed
    validation), `superseded` (replaced by another version) and `loaded`. The five counts sum to
    `line_count`.
    """
    warehouse = Warehouse(spark, warehouse_dir).create()
    feeds = (LEAD_FILES, SALE_FILES)

    def ingest_files(feed: CsvFeed) -> IngestResult:
        lines = CsvFolder(f"{csv_dir}/{feed.source.name}", line_sep).lines(spark)
        return ingest(warehouse, feed, lines, imported_on, "first-import")

    *results, _, _ = run_in_parallel(
        spark,
        *(partial(ingest_files, feed) for feed in feeds),
        partial(setup.seed_calendar, warehouse, *setup.SEED_DATE_RANGE),
        partial(setup.seed_developers, warehouse, setup.SEED_DEVELOPERS),
    )
    load_counts = load_warehouse(
        warehouse, *(warehouse[feed.source].read() for feed in feeds)
    )
    parse_counts = literal_rows(
        spark,
        [
            (feed.facts.name, result.record_count, result.damaged_count)
            for feed, result in zip(feeds, results)
        ],
        "table_name string, records bigint, malformed bigint",
    )
    return parse_counts.join(load_counts, "table_name").selectExpr(
        "table_name",
        "records + malformed AS line_count",
        "malformed",
        "records - extracted AS not_extracted",
        "rejected",
        "extracted - rejected - inserted AS superseded",
        "inserted AS loaded",
    )
