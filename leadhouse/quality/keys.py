"""Key and type checks for the sources before a load and for the warehouse after it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.errors import OrphanKeyError
from leadhouse.functions.dates import date_key
from leadhouse.functions.leads import id_or_unknown, lead_type_or_default
from leadhouse.operators.constraints import (
    ChildTable,
    find_duplicate_keys,
    find_orphan_keys,
    raise_if_not_empty,
    find_violations,
)
from leadhouse.operators.shaping import complete_rows, union_with_labels
from leadhouse.plans.facts import LEADS, SALES
from leadhouse.plans.quarantine import screen
from leadhouse.plans.setup import SEED_DATE_RANGE, calendar
from leadhouse.session import run_in_parallel
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse

SOURCE_KEYS = {"raw_leads": "id", "raw_sales": "id", "raw_customers": "customer_id"}
SOURCE_FEEDS = {"raw_leads": LEADS, "raw_sales": SALES}


def find_source_key_conflicts(source: Dataset) -> DataFrame:
    """Find null or duplicate source keys. Multiple distinct rows for a key indicate conflicting versions."""
    return union_with_labels(
        "table_name",
        {
            name: find_duplicate_keys(source.read(name).drop("imported_on"), key)
            for name, key in SOURCE_KEYS.items()
        },
    )


def validate_sources(
    warehouse: Warehouse, source: Dataset, batch_id: str, refuse_batch: bool = False
) -> DataFrame:
    """Quarantine lead and sale rows that violate warehouse constraints, and return the violations by column.

    If `refuse_batch` is set, any invalid row raises `InvalidRowsError`. Only quarantine tables are written.
    """
    validation_tasks = (
        partial(
            screen,
            source.read(name),
            feed.rules,
            warehouse[feed.quarantine],
            batch_id,
            refuse_batch,
        )
        for name, feed in SOURCE_FEEDS.items()
    )
    run_in_parallel(warehouse.spark, *validation_tasks)
    return union_with_labels(
        "table_name",
        {
            name: find_violations(
                warehouse[feed.quarantine].read_batch(batch_id),
                feed.rules,
                "id",
                "imported_on",
            )
            for name, feed in SOURCE_FEEDS.items()
        },
    )


def _known_types(
    lookup_df: DataFrame, source_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Return the type IDs in the lookup table, plus those a load would derive from labelled source rows."""
    return (
        lookup_df.select(key)
        .union(complete_rows(source_df, label).select(key))
        .distinct()
    )


def find_source_orphans(
    source: Dataset, date_range: tuple[date, date] = SEED_DATE_RANGE, fail: bool = False
) -> DataFrame:
    """Find source values that would violate a warehouse foreign key after defaults are applied.

    If `fail` is set, any violation raises `OrphanKeyError`.
    """
    sale_date_keys = {
        name: date_key(name) for name in ("date_of_reservation", "date_of_contraction")
    }
    sales = ChildTable(
        "raw_sales",
        source.sales.withColumns(
            {**sale_date_keys, "compound_id": id_or_unknown("compound_id")}
        ),
        {
            "lead_id": "leads",
            "compound_id": "compounds",
            "property_type_id": "property_types",
            **dict.fromkeys(sale_date_keys, "calendar"),
        },
    )
    leads = ChildTable(
        "raw_leads",
        source.leads.select(
            "customer_id",
            *map(id_or_unknown, ("user_id", "compound_id")),
            lead_type_or_default(),
            "lead_type",
        ),
        {
            "customer_id": "customers",
            "user_id": "agents",
            "compound_id": "compounds",
            "lead_type_id": "lead_types",
        },
    )
    compounds = ChildTable(
        "compounds",
        source.compounds,
        {"area_id": "areas", "developer_id": "developers"},
    )
    parent_keys = {
        "leads": source.leads.select("id").distinct(),
        "customers": source.customers.select("customer_id").distinct(),
        "agents": source.agents.select("user_id"),
        "compounds": source.compounds.select("compound_id"),
        "areas": source.areas.select("area_id"),
        "developers": source.developers.select("developer_id"),
        "lead_types": _known_types(
            source.lead_types, leads.rows, "lead_type_id", "lead_type"
        ),
        "property_types": _known_types(
            source.property_types, sales.rows, "property_type_id", "property_type"
        ),
        "calendar": calendar(source.spark, *date_range).select("date_id"),
    }
    orphans = find_orphan_keys([sales, leads, compounds], parent_keys)
    if fail:
        raise_if_not_empty(orphans, OrphanKeyError, "the sources break foreign keys")
    return orphans


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Check the declared key constraints of all ten warehouse tables, as a database would on insert.

    Return one row per `table_name`, `column_name` and offending `value`, with its `row_count`. `problem` is
    duplicate_key, missing_value or orphan.
    """
    tables = {spec: warehouse[spec].read() for spec in schema.WAREHOUSE_TABLES}
    constrained_values = union_with_labels(
        "table_name",
        {
            spec.name: df.unpivot(
                [], [*spec.key, *spec.required], "column_name", "value"
            ).where(F.col("column_name").isin(*spec.key) | F.col("value").isNull())
            for spec, df in tables.items()
        },
    )
    invalid_keys = (
        constrained_values.groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .where("value IS NULL OR row_count > 1")
        .withColumn(
            "problem", F.expr("if(value IS NULL, 'missing_value', 'duplicate_key')")
        )
    )
    parents = {parent for spec in tables for parent in spec.foreign_keys.values()}
    orphans = find_orphan_keys(
        [ChildTable.of(spec, df) for spec, df in tables.items() if spec.foreign_keys],
        {parent.name: tables[parent].select(*parent.key) for parent in parents},
    )
    violations = invalid_keys.unionByName(
        orphans.withColumnRenamed("missing_value", "value").withColumn(
            "problem", F.lit("orphan")
        )
    )
    return violations.select(
        "table_name", "column_name", "problem", "value", "row_count"
    )
