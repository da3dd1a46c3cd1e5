"""Incremental extraction.

The watermarks are the maximum timestamps in the stored facts, and a source row is new if it is strictly
after any of them. Late-arriving rows outside the lookback window are therefore missed;
`leadhouse.quality.completeness` measures how many, and the streaming jobs do not miss them.

Maximum timestamps are cached per fact file, and per import date within each source file. A run reads only
the uncached files and the import dates that can contain rows after its watermarks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.dates import (
    MIN_TIMESTAMP,
    date_from_key,
    timestamp_ntz_literal,
)
from leadhouse.sources.folders import Folder
from leadhouse.sources.summaries import summarise_files

# Source-to-warehouse column name mappings.
LEAD_COLUMN_RENAMES = {
    "id": "lead_id",
    "buyer": "is_buyer",
    "seller": "is_seller",
    "commercial": "is_commercial",
    "merged": "is_merged",
    "best_time_to_call": "time_to_call",
}
SALE_COLUMN_RENAMES = {"id": "sale_id"}

WATERMARK_SCHEMA = (
    "updated_mark timestamp_ntz, created_mark timestamp_ntz, sales_mark date"
)

# Maps each source watermark column to the SQL aggregate that computes its watermark from the fact table.
LEAD_WATERMARK_EXPRS = {
    "updated_at": "max(updated_at)",
    "created_at": "max(created_at)",
}
SALE_WATERMARK_EXPRS = {
    "date_of_reservation": "lpad(max(date_of_reservation_id), 8, '0')"
}

Watermarks = Mapping[str, datetime]


class LoadProgress(NamedTuple):
    """Row count and watermarks of a fact table."""

    row_count: int
    marks: Watermarks


class Source(NamedTuple):
    """A source table for incremental loads."""

    # Returns a superset of the rows after the given watermarks.
    candidates: Callable[[Watermarks], DataFrame]
    # Version identifier: sources with the same state contain the same rows. None if unknown.
    state: str | None = None

    @classmethod
    def of(cls, source: DataFrame | Source) -> Source:
        """Wrap a DataFrame as a source without pruning. An existing `Source` is returned unchanged."""
        return source if isinstance(source, Source) else cls(lambda watermarks: source)


def get_load_progress(
    facts: DataFrame, watermark_exprs: Mapping[str, str], cache_dir: Folder
) -> LoadProgress:
    """Return a fact table's row count and watermarks. Dates map to midnight, missing values to `MIN_TIMESTAMP`."""
    file_stats = summarise_files(
        facts,
        cache_dir,
        ["count(*)", *(f"string({expr})" for expr in watermark_exprs.values())],
    ).rows
    watermarks = {
        name: max(
            (datetime.fromisoformat(row[index]) for row in file_stats if row[index]),
            default=MIN_TIMESTAMP,
        )
        for index, name in enumerate(watermark_exprs, start=1)
    }
    return LoadProgress(sum(row[0] for row in file_stats), watermarks)


def apply_lookback(watermarks: Watermarks, days: int) -> Watermarks:
    """Move the watermarks back by `days`, clamping at `MIN_TIMESTAMP`."""
    lookback = timedelta(days=days)
    return {
        name: max(watermark, MIN_TIMESTAMP + lookback) - lookback
        for name, watermark in watermarks.items()
    }


def parquet_source(
    scan: DataFrame,
    watermark_exprs: Mapping[str, str],
    cache_dir: Folder,
    through: date | None,
) -> Source:
    """Build a source of the Parquet rows imported on or before `through`, with pruning by import date."""
    max_exprs = [f"unix_date(to_date(max({name})))" for name in watermark_exprs] + [
        f"string(max({name}))" for name in watermark_exprs
    ]
    summary = summarise_files(scan, cache_dir, max_exprs, by=["string(imported_on)"])

    def exceeds_watermark(
        max_days: list, max_timestamps: list, watermarks: Watermarks
    ) -> bool:
        # Within a day, timestamps sort lexicographically. Avoid parsing: source years may be outside Python's range.
        limits = [
            ((watermarks[name].date() - date(1970, 1, 1)).days, str(watermarks[name]))
            for name in watermark_exprs
        ]
        return any(
            day is not None and (day, ts) > limit
            for day, ts, limit in zip(max_days, max_timestamps, limits)
        )

    def read_candidates(watermarks: Watermarks) -> DataFrame:
        matching_days = {
            day
            for day, *maxima in summary.rows
            if exceeds_watermark(
                maxima[: len(watermark_exprs)],
                maxima[len(watermark_exprs) :],
                watermarks,
            )
        }
        days = sorted(
            day
            for day in matching_days
            if day and (through is None or day <= through.isoformat())
        )
        return scan.where(
            f"imported_on IN ({', '.join(f'DATE {day!r}' for day in days)})"
            if days
            else "false"
        )

    return Source(read_candidates, f"{summary.version} through {through}")


def sales_mark(sale_facts: DataFrame) -> date:
    """Return the latest reservation date of sale facts stored outside the warehouse."""
    return (
        sale_facts.agg(date_from_key(F.max("date_of_reservation_id"))).first()[0]
        or MIN_TIMESTAMP.date()
    )


def filter_after_watermarks(df: DataFrame, watermarks: Watermarks) -> DataFrame:
    """Return the source rows after any watermark. Watermarks are literals to allow predicate pushdown."""
    return df.where(
        reduce(
            or_,
            (
                F.col(name) > timestamp_ntz_literal(ts)
                for name, ts in watermarks.items()
            ),
        )
    )


def project_leads(leads: DataFrame) -> DataFrame:
    """Return the 25 lead columns with their warehouse names."""
    return leads.drop("imported_on").withColumnsRenamed(LEAD_COLUMN_RENAMES)


def project_sales(sales: DataFrame) -> DataFrame:
    """Return the 14 sale columns with their warehouse names."""
    return sales.drop("imported_on").withColumnsRenamed(SALE_COLUMN_RENAMES)
