"""Streaming fact loads and CSV ingestion. No high-water marks are used, so late-arriving rows are loaded too."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.operators.constraints import any_violation_sql
from leadhouse.operators.merge import find_conflicting_keys, semi_join, anti_join
from leadhouse.operators.shaping import union_all
from leadhouse.operators.versions import keep_first, latest_lead_rows
from leadhouse.plans import cleaning
from leadhouse.plans.csv_import import SALE_FILES, ingest
from leadhouse.plans.quarantine import screen
from leadhouse.schema import TableSpec, by_id_range
from leadhouse.scratch import materialize
from leadhouse.sources.csv_files import number_lines
from leadhouse.sources.warehouse import Warehouse
from leadhouse.streaming.changes import write_changes
from leadhouse.streaming.jobs import StreamJob

# Every source row version applied to the lead facts. Tie-breaking uses raw values, which the facts lack.
LEAD_VERSIONS = TableSpec(
    "staging", "lead_versions", schema.RAW_LEAD_DDL, slicing=by_id_range("id")
)

SALE_FILE_STATS = TableSpec(
    "audit",
    "sale_file_tally",
    "file_name string, accepted bigint, rejected bigint, last_reservation timestamp_ntz",
)


def _drop_outdated_leads(leads: DataFrame) -> DataFrame:
    """Keep all invalid rows and the latest valid row per lead. No other row would be written to a table."""
    invalid_row_id = F.when(
        F.expr(any_violation_sql(cleaning.LEAD_RULES)), F.monotonically_increasing_id()
    )
    tagged = leads.withColumn("_rejected", invalid_row_id)
    return keep_first(tagged, ["id", "_rejected"], ["updated_at DESC NULLS LAST"]).drop(
        "_rejected"
    )


def _get_new_lead_versions(versions: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that become their lead's latest version. Only conflicting rows are shuffled and sorted."""
    conflicting_ids = find_conflicting_keys(versions, incoming, ["id"])
    candidates = versions.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    latest = materialize(
        latest_lead_rows(semi_join(candidates, conflicting_ids, ["id"]))
        .where("is_new")
        .drop("is_new")
    )
    return anti_join(incoming, conflicting_ids, ["id"]).unionByName(latest)


def _upsert_leads(warehouse: Warehouse, leads: DataFrame, batch: str) -> None:
    accepted = screen(
        leads, cleaning.LEAD_RULES, warehouse[schema.REJECTED_LEADS], batch
    )
    versions = warehouse[LEAD_VERSIONS]
    facts = warehouse[schema.FCT_LEADS]
    new_versions = _get_new_lead_versions(versions.read_near(accepted), accepted)
    if not new_versions.select("id").isEmpty():
        cleaned = cleaning.clean_leads(new_versions)
        key = facts.spec.key
        existing = facts.read_near(cleaned)
        updated_keys = find_conflicting_keys(existing, cleaned, key)
        before, after = (semi_join(df, updated_keys, key) for df in (existing, cleaned))
        write_changes(
            facts, before, after, inserted=anti_join(cleaned, updated_keys, key)
        )
        # Append last so that a batch retried after a crash selects the same versions.
        versions.append(new_versions)


def _append_sales(warehouse: Warehouse, sales: DataFrame, batch: str) -> None:
    accepted = screen(
        sales, cleaning.SALE_RULES, warehouse[schema.REJECTED_SALES], batch
    )
    first_seen = keep_first(accepted, ["id"], ["imported_on"])
    warehouse[schema.FCT_SALES].append_new(
        materialize(cleaning.to_sale_facts(cleaning.clean_sales(first_seen)))
    )


def _ingest_sale_lines(warehouse: Warehouse, lines: DataFrame, batch: str) -> None:
    ingested = ingest(warehouse, SALE_FILES, lines, date.today(), batch)
    file_stats = (
        union_all([ingested.records, ingested.damaged])
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count("reason").alias("rejected"),
            F.max("date_of_reservation").alias("last_reservation"),
        )
    )
    warehouse[SALE_FILE_STATS].append(file_stats, batch)


def sale_file_tally(warehouse: Warehouse) -> DataFrame:
    """Return accepted and rejected line counts per ingested file, summed because a file may span several batches."""
    return (
        warehouse[SALE_FILE_STATS]
        .read()
        .groupBy("file_name")
        .agg(
            F.sum("accepted").alias("accepted"),
            F.sum("rejected").alias("rejected"),
            F.max("last_reservation").alias("last_reservation"),
        )
    )


# Upserts leads into `fct_leads`. An older version never overwrites a newer one, regardless of arrival order.
LEAD_UPSERT_JOB = StreamJob(
    "lead-upsert", _upsert_leads, on_arrival=_drop_outdated_leads
)
# Appends sales, received in import order, to `fct_sales`. The first valid row per sale is kept and never updated.
SALE_APPEND_JOB = StreamJob("sale-append", _append_sales)
# Ingests lines from a watched `CsvFolder` into the sale source table and records per-file statistics.
SALE_CSV_INGEST_JOB = StreamJob(
    "sale-csv-ingest", _ingest_sale_lines, on_arrival=number_lines
)
