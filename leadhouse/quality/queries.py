"""Data quality checks exposed as named queries over a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadhouse.operators.shaping import union_with_labels
from leadhouse.plans.daily import run_daily_load
from leadhouse.plans.dimensions import load_supporting_dimensions
from leadhouse.quality import completeness, consistency, keys, profiling
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and non-null count of every lead and sale column."""
    source = Dataset(spark, data_dir)
    profiles = {
        name: profiling.profile(source.read(name).drop("imported_on"))
        for name in keys.SOURCE_FEEDS
    }
    return union_with_labels("table_name", profiles)


def null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead column's null rate by import month, flagging drift from the baseline."""
    return profiling.null_rate_drift(Dataset(spark, data_dir).leads)


def frequent_lead_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, agents, compounds and campaigns that occur in at least 1% of lead rows."""
    leads = Dataset(spark, data_dir).leads
    return profiling.frequent_values(
        leads, ["customer_id", "user_id", "compound_id", "campaign"]
    )


def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of leads, stratified by type and status, for checking a load manually."""
    return profiling.inspection_sample(Dataset(spark, data_dir).leads)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate lead, sale and customer keys in the sources."""
    return keys.find_source_key_conflicts(Dataset(spark, data_dir))


def check_foreign_keys(
    spark: SparkSession, data_dir: str, fail: bool = False
) -> DataFrame:
    """Find source values that would violate any of the warehouse's eleven foreign keys."""
    return keys.find_source_orphans(Dataset(spark, data_dir), fail=fail)


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten tables into a scratch warehouse and return the remaining key violations."""
    warehouse = Warehouse.scratch(spark).create()
    load_supporting_dimensions(warehouse, Dataset(spark, data_dir), "audit")
    run_daily_load(spark, data_dir, warehouse.root)
    return keys.audit_warehouse(warehouse)


def validate_source_rows(
    spark: SparkSession, data_dir: str, refuse_batch: bool = False
) -> DataFrame:
    """Return each source row and column that violates a warehouse constraint, with the reason."""
    return keys.validate_sources(
        Warehouse.scratch(spark), Dataset(spark, data_dir), "validation", refuse_batch
    )


def check_fact_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads and sales that have inconsistent dates or conflict with the compound lookup table."""
    source = Dataset(spark, data_dir)
    return consistency.find_inconsistencies(
        source.leads, source.sales, source.compounds
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find type and area IDs that have multiple labels in the sources."""
    source = Dataset(spark, data_dir)
    return consistency.label_conflicts(source.leads, source.sales)


def missed_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving or undated lead versions that daily extracts miss."""
    return completeness.missed_lead_changes(Dataset(spark, data_dir).leads)


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily appends with the source by month, reporting missed sales and unapplied updates."""
    return completeness.reconcile_sales(Dataset(spark, data_dir).sales)


def import_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by month how many days lead changes and reservations take to reach the source tables."""
    source = Dataset(spark, data_dir)
    return completeness.import_delays(source.leads, source.sales)
