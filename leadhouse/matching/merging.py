"""Merge duplicate customers in the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.functions.text import normalise_text, phone_key
from leadhouse.matching.customers import build_identity_clusters
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.merge import anti_join
from leadhouse.schema import TableSpec
from leadhouse.scratch import materialize
from leadhouse.sources.warehouse import Warehouse

CUSTOMER_PEOPLE = TableSpec(
    "warehouse",
    "customer_people",
    "customer_id bigint, person_id bigint",
    ("customer_id",),
)
_ATTRIBUTE_COLUMNS = schema.DIM_CUSTOMER.columns[1:]


def build_golden_records(customers: DataFrame, person_mapping: DataFrame) -> DataFrame:
    """Build one golden record per person from the most recently imported valid value of each attribute.

    Ties are broken by comparing rows in column order, ascending with nulls last.
    """
    tie_breakers = [
        sort_key
        for column in _ATTRIBUTE_COLUMNS
        for sort_key in (F.isnull(column), F.col(column))
    ]
    priority = F.struct(-F.unix_date("imported_on"), "customer_id", *tie_breakers)

    def latest_valid_value(column: str) -> Column:
        normalised = (
            phone_key(column) if column == "phone_number" else normalise_text(column)
        )
        return F.min_by(column, F.when(normalised.isNotNull(), priority)).alias(column)

    merged = (
        customers.join(person_mapping, "customer_id")
        .groupBy("person_id")
        .agg(*map(latest_valid_value, _ATTRIBUTE_COLUMNS))
    )
    return merged.withColumnRenamed("person_id", "customer_id")


def merge_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Replace each person's dimension rows with their golden record, and remap their lead facts to it.

    `customers` is the full export, including historical versions. Customers absent from it, such as placeholders,
    are left unchanged. `CUSTOMER_PEOPLE` stores the mapping from customer id to person id. The merge is idempotent
    and safe to rerun after an interruption.
    """
    dimension = warehouse[schema.DIM_CUSTOMER]
    facts = warehouse[schema.FCT_LEADS]
    warehouse[CUSTOMER_PEOPLE].replace(build_identity_clusters(customers))
    person_mapping = warehouse[CUSTOMER_PEOPLE].read()
    unmatched = anti_join(dimension.read(), person_mapping, dimension.spec.key)
    dimension.replace(
        unmatched.unionByName(build_golden_records(customers, person_mapping))
    )
    facts_to_remap = facts.read().join(
        person_mapping.where("customer_id != person_id"), "customer_id"
    )
    facts.upsert(
        materialize(facts_to_remap.withColumn("customer_id", F.col("person_id")))
    )


def build_merge_report(warehouse: Warehouse, leads_before: DataFrame) -> DataFrame:
    """Return each person's stored record with counts of their ids, leads, and leads remapped since `leads_before`."""
    id_counts = (
        warehouse[CUSTOMER_PEOPLE]
        .read()
        .groupBy("person_id")
        .agg(F.count("*").alias("id_count"))
    )
    records = (
        warehouse[schema.DIM_CUSTOMER]
        .read()
        .withColumnRenamed("customer_id", "person_id")
    )
    lead_stats = (
        warehouse[schema.FCT_LEADS]
        .read()
        .join(
            leads_before.selectExpr("lead_id", "customer_id AS earlier_id"), "lead_id"
        )
        .groupBy(F.col("customer_id").alias("person_id"))
        .agg(
            F.count("*").alias("lead_count"),
            F.expr("count_if(customer_id != earlier_id) AS moved_leads"),
            F.bool_or("do_not_call").alias("do_not_call"),
        )
    )
    report = lookup_join(id_counts.join(records, "person_id"), lead_stats, "person_id")
    return report.fillna({"lead_count": 0, "moved_leads": 0, "do_not_call": False})
