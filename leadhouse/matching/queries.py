"""Named queries that run the matching jobs on a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadhouse.matching import customers, leads, merging, scoring
from leadhouse.plans import facts
from leadhouse.scratch import publish, new_scratch_dir
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from customer id to person id, matching on phone or on name and address."""
    mapping = customers.build_identity_clusters(Dataset(spark, data_dir).customers)
    return publish(mapping, output_dir or new_scratch_dir(spark, "people"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse, merge duplicate customers, and report each person's golden record and lead counts."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.load_facts(warehouse, facts.LEADS, source.leads, "run-1")
    leads_before = warehouse[facts.LEADS.facts].read()
    merging.merge_customers(warehouse, source.customers)
    return merging.build_merge_report(warehouse, leads_before)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customers with the same address and fuzzy-matching names."""
    return customers.find_similar_customers(Dataset(spark, data_dir).customers)


def customer_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs of duplicate customers, scored by match probability."""
    source = Dataset(spark, data_dir)
    return scoring.score_customer_pairs(source.customers, source.leads)


def repeat_enquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads that repeat a customer's recent enquiry about the same compound."""
    return leads.find_repeat_enquiries(Dataset(spark, data_dir).leads)


def buyer_seller_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each open seller, count the open buyers in its market and price range, and find the closest by price."""
    return leads.match_buyers_to_sellers(Dataset(spark, data_dir).leads)


def compound_co_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of compounds that the same customers enquire about."""
    return leads.compound_co_interest(Dataset(spark, data_dir).leads)
