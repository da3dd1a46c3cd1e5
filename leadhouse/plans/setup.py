"""Create and seed a new warehouse. Every step is idempotent and adds only missing data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.functions.dates import (
    MIN_TIMESTAMP,
    date_key,
    day_of_week,
    timestamp_ntz_literal,
)
from leadhouse.operators.shaping import date_series, literal_rows
from leadhouse.schema import TableSpec
from leadhouse.session import run_in_parallel
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse

# Seed data for the date and developer dimensions.
SEED_DATE_RANGE = (date(2022, 12, 1), date(2022, 12, 31))
SEED_DEVELOPERS = {
    developer_id: f"Developer {developer_id}"
    for developer_id in (8, 33, 87, 65, 64, 16)
}

# Maps dimensions to their manually maintained source lookup tables.
SOURCE_LOOKUP_TABLES = {
    schema.DIM_USER: "agents",
    schema.DIM_COMPOUND: "compounds",
    schema.DIM_AREA: "areas",
    schema.DIM_DEVELOPER: "developers",
    schema.DIM_LEAD_TYPE: "lead_types",
    schema.DIM_PROPERTY_TYPE: "property_types",
}


def copy_missing_lists(
    warehouse: Warehouse, source: Dataset, dimensions: Iterable[TableSpec]
) -> None:
    """Populate each given dimension from its source lookup table if it has never been written."""
    unwritten_specs = [
        spec for spec in dimensions if not warehouse[spec].live_folders()
    ]
    tasks = (
        partial(warehouse[spec].replace, source.read(SOURCE_LOOKUP_TABLES[spec]))
        for spec in unwritten_specs
    )
    run_in_parallel(warehouse.spark, *tasks)


def set_up(
    warehouse: Warehouse, source: Dataset, catalog_prefix: str | None = None
) -> None:
    """Create the warehouse with the six source lookup tables, and register it in the catalog if given a prefix."""
    copy_missing_lists(warehouse.create(), source, SOURCE_LOOKUP_TABLES)
    if catalog_prefix:
        warehouse.register(catalog_prefix)


def calendar(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Generate date dimension rows from `first` to `last`, inclusive."""
    return date_series(spark, first, last).select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        day_of_week("full_date").alias("day_of_week"),
    )


def seed_calendar(warehouse: Warehouse, first: date, last: date) -> int:
    """Insert the range's missing dates into the date dimension, and return the number inserted."""
    return warehouse[schema.DIM_DATE].append_new(calendar(warehouse.spark, first, last))


def extend_calendar(warehouse: Warehouse, sales: DataFrame) -> int:
    """Extend the date dimension to cover every sale date after `MIN_TIMESTAMP`, filling any gaps."""
    timestamps = sales.select(
        F.explode(F.array("date_of_reservation", "date_of_contraction")).alias("moment")
    )
    sale_dates = timestamps.where(
        F.col("moment") > timestamp_ntz_literal(MIN_TIMESTAMP)
    ).select(F.to_date("moment"))
    all_dates = warehouse[schema.DIM_DATE].read().select("full_date").union(sale_dates)
    min_date, max_date = all_dates.agg(F.min("full_date"), F.max("full_date")).first()
    return seed_calendar(warehouse, min_date, max_date) if min_date else 0


def seed_developers(warehouse: Warehouse, names: Mapping[int, str]) -> int:
    """Insert missing developers from an id-to-name mapping. Existing developers keep their names."""
    seed_df = literal_rows(
        warehouse.spark, list(names.items()), schema.DIM_DEVELOPER.ddl
    )
    return warehouse[schema.DIM_DEVELOPER].append_new(seed_df)
