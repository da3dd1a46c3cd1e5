"""Consistency checks for conflicting source values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.dates import days_between
from leadhouse.functions.leads import lead_type_or_default
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.versions import current_leads, current_sales
from leadhouse.scratch import materialize


def _find_rule_violations(
    df: DataFrame, id_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return complete_rows(
        df.select(
            F.explode(violated_rules).alias("rule"), F.col(id_column).alias("id")
        ),
        "rule",
    )


def find_inconsistencies(
    leads: DataFrame, sales: DataFrame, compounds: DataFrame
) -> DataFrame:
    """Return one row per date, area or developer `rule` violated by each current lead or sale.

    Null values do not count as violations.
    """
    compound_lookup = compounds.selectExpr(
        "compound_id", "area_id AS listed_area", "developer_id AS listed_developer"
    )
    leads = materialize(
        current_leads(
            leads, "compound_id", "developer_id", "area_id", "created_at", "updated_at"
        )
    )
    sales = current_sales(
        sales,
        "lead_id",
        "date_of_reservation",
        "date_of_contraction",
        "area_id",
        "compound_id",
    )
    sales = lookup_join(sales, leads.select("lead_id", "created_at"), "lead_id")
    lead_rules = {
        "lead_updated_before_created": F.col("updated_at") < F.col("created_at"),
        "lead_area_mismatch": F.col("area_id") != F.col("listed_area"),
        "lead_developer_mismatch": F.col("developer_id") != F.col("listed_developer"),
    }
    sale_rules = {
        "sale_area_mismatch": F.col("area_id") != F.col("listed_area"),
        "sale_signed_before_reserved": days_between(
            "date_of_reservation", "date_of_contraction"
        )
        < 0,
        "sale_before_lead": days_between("created_at", "date_of_reservation") < 0,
    }
    return _find_rule_violations(
        leads.join(compound_lookup, "compound_id", "left"), "lead_id", lead_rules
    ).unionByName(
        _find_rule_violations(
            sales.join(compound_lookup, "compound_id", "left"), "sale_id", sale_rules
        )
    )


def _label_pairs(df: DataFrame, **dimensions: tuple[Column, str]) -> DataFrame:
    pairs = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            key.alias("id"),
            F.col(label).alias("label"),
        )
        for dimension, (key, label) in dimensions.items()
    ]
    return complete_rows(
        df.select(F.inline(F.array(*pairs)), "imported_on"), "id", "label"
    )


def label_conflicts(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Return all labels for each lead type, property type or area ID that has more than one label."""
    area_id = F.col("area_id")
    pairs = _label_pairs(
        leads,
        lead_type=(lead_type_or_default(), "lead_type"),
        area=(area_id, "location"),
    ).union(
        _label_pairs(
            sales,
            property_type=(F.col("property_type_id"), "property_type"),
            area=(area_id, "unit_location"),
        )
    )
    label_stats = materialize(
        pairs.groupBy("dimension", "id", "label").agg(
            F.count("*").alias("row_count"),
            F.min("imported_on").alias("first_imported"),
            F.max("imported_on").alias("last_imported"),
        )
    )
    conflicts = (
        label_stats.groupBy("dimension", "id")
        .agg(
            F.count("*").alias("labels"),
            F.min_by("label", F.struct(-F.col("row_count"), "label")).alias("top"),
        )
        .where("labels > 1")
    )
    return lookup_join(label_stats, conflicts, "dimension", "id", how="inner").select(
        *label_stats.columns, (F.col("label") == F.col("top")).alias("most_used")
    )
