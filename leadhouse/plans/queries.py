"""Load jobs exposed as named queries over a source directory.

Each query runs a job in a new scratch warehouse and returns the stored result. Most run an initial load as of
`go_live` and then load the complete source, so the incremental path is exercised too.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.functions.call_time import call_time_category
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.merge import classify_merge_actions
from leadhouse.operators.shaping import union_with_labels, literal_rows, union_all
from leadhouse.operators.versions import latest_lead_rows
from leadhouse.plans import (
    cleaning,
    corrections,
    csv_import,
    daily,
    dimensions,
    erasure,
    extract,
    facts,
    held_sales,
    monthly_sales,
    sale_edits,
    setup,
)
from leadhouse.plans.quarantine import land_batch, screen
from leadhouse.scratch import materialize, new_scratch_dir
from leadhouse.session import run_in_parallel
from leadhouse.sources.csv_files import CsvFolder, find_unused_line_separator
from leadhouse.sources.dataset import (
    GO_LIVE_DATE,
    REPORT_DATE,
    Dataset,
    split_by_import_date,
)
from leadhouse.sources.tables import TARGET_FILE_BYTES
from leadhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HALF_YEAR_ENDS = (date(2021, 6, 1), date(2021, 12, 1), date(2022, 6, 1), GO_LIVE_DATE)
DORMANT_BEFORE = date(2022, 1, 1)

# An analyst's report that accesses the warehouse only through its catalog table names.
PIPELINE_BY_DEPARTMENT = """
    WITH facts AS (
        SELECT user_id, status_name, 1 AS leads, budget, 0 AS sales, 0 AS unit_value FROM {database}.fct_leads
        UNION ALL
        SELECT user_id, status_name, 0, 0, 1, unit_value
        FROM {database}.fct_sales LEFT JOIN {database}.fct_leads USING (lead_id)
    )
    SELECT department, status_name, sum(leads) AS lead_count, sum(budget) AS budget, sum(sales) AS sale_count,
        sum(unit_value) AS unit_value
    FROM facts LEFT JOIN {database}.dim_user USING (user_id)
    GROUP BY department, status_name"""


def daily_load(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the fact table load counts for three daily loads: initial, incremental and a rerun."""
    warehouse = Warehouse.scratch(spark)
    for run_date in (go_live, None, None):
        daily.run_daily_load(spark, data_dir, warehouse.root, run_date)
    runs = warehouse[daily.LOAD_RUNS].read()
    return runs.where(
        F.col("table_name").isin(schema.FCT_LEADS.name, schema.FCT_SALES.name)
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted, overwritten and total row counts for each of the four tables in a full load."""
    counts = daily.run_daily_load(spark, data_dir, Warehouse.scratch(spark).root)
    return counts.select("table_name", "inserted", "overwritten", "total_rows")


class _InjectedFailure(Exception):
    """Raised to simulate a failure during a load."""


def _fail_after_leads(table_name: str) -> None:
    if table_name == schema.FCT_LEADS.name:
        raise _InjectedFailure


def daily_load_restart(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Inject a failure between a load's two fact table writes, retry it, and return the stored facts."""
    warehouse = Warehouse.scratch(spark)
    daily.run_daily_load(spark, data_dir, warehouse.root, go_live)
    try:
        daily.run_daily_load(
            spark, data_dir, warehouse.root, on_published=_fail_after_leads
        )
    except _InjectedFailure:
        daily.run_daily_load(spark, data_dir, warehouse.root)
    return union_all(
        warehouse[spec]
        .read()
        .select(F.lit(spec.name), *spec.key, amount_col)
        .toDF("table_name", "id", "amount")
        for spec, amount_col in (
            (schema.FCT_LEADS, "budget"),
            (schema.FCT_SALES, "unit_value"),
        )
    )


def daily_load_replay(
    spark: SparkSession, data_dir: str, end_date: date = REPORT_DATE, days: int = 7
) -> DataFrame:
    """Backfill `days` daily loads in order, and return the fact counts and watermarks after each."""
    return daily.catch_up(
        spark,
        data_dir,
        Warehouse.scratch(spark).root,
        end_date - timedelta(days - 1),
        end_date,
    )


def daily_load_with_lookback(
    spark: SparkSession,
    data_dir: str,
    look_back_days: int = 14,
    go_live: date = GO_LIVE_DATE,
) -> DataFrame:
    """Return the stored facts after three daily loads that use a lookback window to recover late-arriving rows."""
    warehouse = Warehouse.scratch(spark)
    options = facts.LoadOptions(look_back_days=look_back_days)
    for run_date in (go_live, go_live + timedelta(days=15), None):
        daily.run_daily_load(spark, data_dir, warehouse.root, run_date, options)
    projections = {
        schema.FCT_LEADS: (
            "lead_id AS id",
            "compound_id",
            "budget AS amount",
            "status_name",
            "updated_at",
        ),
        schema.FCT_SALES: (
            "sale_id AS id",
            "compound_id",
            "unit_value AS amount",
            "date_of_contraction_id",
        ),
    }
    return union_with_labels(
        "table_name",
        {
            spec.name: warehouse[spec].read().selectExpr(*projections[spec])
            for spec in projections
        },
    )


def reload_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply back-office corrections to the rows quarantined by a full load, and return each row's outcome."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    daily.run_daily_load(spark, data_dir, warehouse.root)

    def reload_feed(
        feed: facts.Feed, corrections_df: DataFrame, amount_col: str
    ) -> DataFrame:
        outcomes = corrections.reload_quarantine(warehouse, feed, corrections_df)
        stored = (
            warehouse[feed.facts]
            .read()
            .select(*feed.facts.key, amount_col)
            .toDF("id", "stored_amount")
        )
        return lookup_join(outcomes, stored, "id")

    leads, sales = run_in_parallel(
        spark,
        partial(reload_feed, facts.LEADS, source.lead_corrections, "budget"),
        partial(reload_feed, facts.SALES, source.sale_corrections, "unit_value"),
    )
    return union_with_labels("table_name", {"raw_leads": leads, "raw_sales": sales})


def live_warehouse_sql(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Register the tables once, then run a SQL report of leads and sales by department after each of two loads."""
    warehouse = Warehouse.scratch(spark)
    prefix = _generate_unique_prefix()
    reports = []
    setup.set_up(warehouse, Dataset(spark, data_dir), prefix)
    for run_no, run_date in enumerate((go_live, None), start=1):
        daily.run_daily_load(spark, data_dir, warehouse.root, run_date)
        report = spark.sql(
            PIPELINE_BY_DEPARTMENT.format(database=f"{prefix}_warehouse")
        )
        reports.append(materialize(report.select(F.lit(run_no).alias("run_no"), "*")))
    return union_all(reports)


def hold_orphan_sales(
    spark: SparkSession, data_dir: str, batch_ends: Sequence[date] = HALF_YEAR_ENDS
) -> DataFrame:
    """Return each sale's arrival and load batch when orphan sales are held until their lead is loaded."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batches = zip(
        split_by_import_date(source.leads, *batch_ends),
        split_by_import_date(source.sales, *batch_ends),
    )
    for batch_no, (leads, sales) in enumerate(batches, start=1):
        held_sales.load_batch(warehouse, leads, sales, batch_no)
    sales = held_sales.stored_and_held_sales(warehouse)
    return sales.select(
        "sale_id", "lead_id", "unit_value", "arrived_batch", "loaded_batch"
    )


def erase_dormant_customers(
    spark: SparkSession, data_dir: str, cutoff_date: date = DORMANT_BEFORE
) -> DataFrame:
    """Erase the personal data of long-inactive customers with no purchases, and return the customer dimension."""
    source = Dataset(spark, data_dir)
    warehouse = _build_loaded_warehouse(facts.LEADS, source.leads, None)
    dimensions.load_customers(warehouse, source.customers, source.leads, "run-1")
    dormant = erasure.dormant_customers(warehouse, source, cutoff_date)
    free_text_leads = (
        warehouse[schema.FCT_LEADS]
        .read()
        .where(erasure.HAS_FREE_TEXT)
        .groupBy("customer_id")
    )
    counts_before = materialize(free_text_leads.agg(F.count("*").alias("typed_before")))
    erasure.erase_customers(warehouse, dormant)

    leads = warehouse[schema.FCT_LEADS].read().groupBy("customer_id")
    counts_after = leads.agg(
        F.count("*").alias("lead_count"),
        F.expr(f"count_if({erasure.HAS_FREE_TEXT}) AS typed"),
    )
    report = warehouse[schema.DIM_CUSTOMER].read()
    for metrics in (
        dormant.withColumn("dormant", F.lit(True)),
        counts_before,
        counts_after,
    ):
        report = report.join(metrics, "customer_id", "left")
    return report.fillna(
        {"dormant": False, "lead_count": 0, "typed_before": 0, "typed": 0}
    ).selectExpr(
        *schema.DIM_CUSTOMER.columns,
        "dormant",
        "lead_count",
        "typed_before - typed AS scrubbed_leads",
    )


def compact_appended_tables(
    spark: SparkSession,
    data_dir: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    end_date: date = REPORT_DATE,
) -> DataFrame:
    """Return daily source and quarantine row counts after a week of appends, a compaction and a replayed batch."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def ingest_week(
        feed: facts.Feed, spec: schema.TableSpec, df: DataFrame, ts_col: str
    ) -> dict[str, DataFrame]:
        table = warehouse[spec]
        quarantine = warehouse[feed.quarantine]
        batches = split_by_import_date(
            df, *(end_date - timedelta(days=offset) for offset in range(6, 0, -1))
        )
        loads = [
            partial(land_batch, table, b, feed.rules, quarantine, f"day-{n}")
            for n, b in enumerate(batches)
        ]
        for load in loads[:-1]:
            load()
        for target in (table, quarantine):
            log.info(
                "compacted %s from %d to %d files",
                target.spec.name,
                *target.compact(target_file_bytes),
            )
        for load in loads[-2:]:
            load()
        metrics = [
            "count(*) AS row_count",
            "count(DISTINCT id) AS id_count",
            f"max({ts_col}) AS latest",
        ]
        tables = {spec.name: table, f"quarantined_{spec.name}": quarantine}
        return {
            name: target.read().groupBy("imported_on").agg(*map(F.expr, metrics))
            for name, target in tables.items()
        }

    leads, sales = run_in_parallel(
        spark,
        partial(
            ingest_week, facts.LEADS, schema.SOURCE_LEADS, source.leads, "updated_at"
        ),
        partial(
            ingest_week,
            facts.SALES,
            schema.SOURCE_SALES,
            source.sales,
            "date_of_reservation",
        ),
    )
    return union_with_labels("table_name", leads | sales)


def _generate_unique_prefix() -> str:
    return f"leadhouse_{uuid.uuid4().hex[:12]}"


def _run_fact_loads(
    warehouse: Warehouse, feed: facts.Feed, scan: DataFrame, *run_dates: date | None
) -> None:
    for run_no, run_date in enumerate(run_dates, start=1):
        facts.load_facts(
            warehouse,
            feed,
            facts.source_files(warehouse, feed, scan, run_date),
            f"run-{run_no}",
        )


def _build_loaded_warehouse(
    feed: facts.Feed, scan: DataFrame, *run_dates: date | None
) -> Warehouse:
    warehouse = Warehouse.scratch(scan.sparkSession)
    _run_fact_loads(warehouse, feed, scan, *run_dates)
    return warehouse


def _extract_next_batch(feed: facts.Feed, scan: DataFrame, go_live: date) -> DataFrame:
    warehouse = _build_loaded_warehouse(feed, scan, go_live)
    return facts.extract_batch(
        warehouse, feed, facts.source_files(warehouse, feed, scan)
    ).rows


def high_water_marks(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the three watermarks after the initial load."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        partial(_run_fact_loads, warehouse, facts.LEADS, source.leads, go_live),
        partial(_run_fact_loads, warehouse, facts.SALES, source.sales, go_live),
    )
    return literal_rows(
        spark, [daily.read_watermarks(warehouse)], extract.WATERMARK_SCHEMA
    )


def extract_leads(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the new and changed lead rows that the first incremental load would extract."""
    return extract.project_leads(
        _extract_next_batch(facts.LEADS, Dataset(spark, data_dir).leads, go_live)
    )


def extract_sales(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the sale rows that the first incremental load would extract."""
    return extract.project_sales(
        _extract_next_batch(facts.SALES, Dataset(spark, data_dir).sales, go_live)
    )


def classify_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead row's call-time text and its category."""
    return Dataset(spark, data_dir).leads.select(
        F.col("id").alias("lead_id"),
        "best_time_to_call",
        call_time_category("best_time_to_call").alias("time_to_call"),
    )


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate leads, fill nulls, classify values and cast types. Rows that cannot be cleaned are quarantined."""
    leads = Dataset(spark, data_dir).leads
    quarantine = Warehouse.scratch(spark)[schema.REJECTED_LEADS]
    accepted = screen(leads, cleaning.LEAD_CLEANING_RULES, quarantine, "cleaning")
    return cleaning.clean_leads(latest_lead_rows(accepted))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls and cast types in every sale row. Rows that cannot be cleaned are quarantined."""
    sales = Dataset(spark, data_dir).sales
    quarantine = Warehouse.scratch(spark)[schema.REJECTED_SALES]
    return cleaning.clean_sales(
        screen(sales, cleaning.SALE_CLEANING_RULES, quarantine, "cleaning")
    )


def load_lead_facts(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the current-state lead facts after an initial load and an incremental upsert."""
    return _build_loaded_warehouse(
        facts.LEADS, Dataset(spark, data_dir).leads, go_live, None
    )[schema.FCT_LEADS].read()


def load_sale_facts(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the append-only sale facts after an initial and an incremental load."""
    return _build_loaded_warehouse(
        facts.SALES, Dataset(spark, data_dir).sales, go_live, None
    )[schema.FCT_SALES].read()


def load_lead_type_dim(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the lead type dimension after two lead batches update its labels. Descriptions are preserved."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    setup.copy_missing_lists(warehouse, source, [schema.DIM_LEAD_TYPE])
    for batch in split_by_import_date(source.leads, go_live):
        dimensions.load_lead_types(warehouse, batch)
    return warehouse[schema.DIM_LEAD_TYPE].read()


def load_property_type_dim(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the property type dimension after two sale batches update its labels."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    setup.copy_missing_lists(warehouse, source, [schema.DIM_PROPERTY_TYPE])
    for batch in split_by_import_date(source.sales, go_live):
        dimensions.load_property_types(warehouse, batch)
    return warehouse[schema.DIM_PROPERTY_TYPE].read()


def load_customer_dim(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return the customer dimension after two batches, with placeholders for customers found only in leads."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batches = zip(
        split_by_import_date(source.customers, go_live),
        split_by_import_date(source.leads, go_live),
    )
    for run_no, (customers, leads) in enumerate(batches, start=1):
        dimensions.load_customers(warehouse, customers, leads, f"run-{run_no}")
    return dimensions.read_members(warehouse, schema.DIM_CUSTOMER)


def load_lookup_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the user, compound, area and developer dimensions, including placeholders."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimensions.load_lookups(warehouse, source)
    return union_all(
        dimensions.read_members(warehouse, spec)
        .select(F.lit(spec.name), *spec.columns[:2], "placeholder")
        .toDF("table_name", "id", "label", "placeholder")
        for spec in dimensions.LOOKUP_DIMENSIONS
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the setup twice and describe the ten resulting warehouse tables."""
    source = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    setup.set_up(warehouse, source)
    setup.set_up(warehouse, source, catalog_prefix=_generate_unique_prefix())
    return warehouse.describe()


def seed_calendar(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = setup.SEED_DATE_RANGE,
) -> DataFrame:
    """Return the date dimension, seeded with `date_range` and then extended to cover every sale date."""
    warehouse = Warehouse.scratch(spark)
    setup.seed_calendar(warehouse, *date_range)
    setup.extend_calendar(warehouse, Dataset(spark, data_dir).sales)
    return warehouse[schema.DIM_DATE].read()


def seed_developers(
    spark: SparkSession, data_dir: str, names: Mapping[int, str] = setup.SEED_DEVELOPERS
) -> DataFrame:
    """Return the developer dimension after seeding it twice. Each missing developer is inserted only once."""
    warehouse = Warehouse.scratch(spark)
    setup.copy_missing_lists(
        warehouse, Dataset(spark, data_dir), [schema.DIM_DEVELOPER]
    )
    for _ in range(2):
        setup.seed_developers(warehouse, names)
    return warehouse[schema.DIM_DEVELOPER].read()


def _ingest_and_read_lines(
    spark: SparkSession, feed: csv_import.CsvFeed, lines: DataFrame
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    csv_folder = CsvFolder(
        new_scratch_dir(spark, "csv"), find_unused_line_separator(lines)
    )
    csv_folder.add_files(lines, feed.record)
    csv_import.ingest(
        warehouse, feed, csv_folder.lines(spark), REPORT_DATE, "branch-files"
    )
    rejected = warehouse[feed.quarantine].read().select("rejected_line")
    return union_all([rejected, warehouse[feed.source].read().drop("imported_on")])


def ingest_leads_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branch's lead CSV files, and return each line as a typed record or a quarantined line."""
    return _ingest_and_read_lines(
        spark, csv_import.LEAD_FILES, Dataset(spark, data_dir).lead_lines
    )


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branch's sale CSV files, and return each line as a typed record or a quarantined line."""
    return _ingest_and_read_lines(
        spark, csv_import.SALE_FILES, Dataset(spark, data_dir).sale_lines
    )


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the branch's CSV files, and return each line's outcome."""
    source = Dataset(spark, data_dir)
    csv_dir = new_scratch_dir(spark, "csv")
    lines_by_feed = {
        csv_import.LEAD_FILES: source.lead_lines,
        csv_import.SALE_FILES: source.sale_lines,
    }
    line_separator = find_unused_line_separator(union_all(lines_by_feed.values()))

    def write_csv_files(feed: csv_import.CsvFeed) -> None:
        CsvFolder(f"{csv_dir}/{feed.source.name}", line_separator).add_files(
            lines_by_feed[feed], feed.record
        )

    run_in_parallel(spark, *(partial(write_csv_files, feed) for feed in lines_by_feed))
    return csv_import.first_import(
        spark, csv_dir, Warehouse.scratch(spark).root, REPORT_DATE, line_separator
    )


def merge_sale_edits(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Merge late-arriving sales and edits, and return the sale facts with each row's merge action."""
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    output_cols = "sale_id lead_id date_of_reservation_id date_of_contraction_id unit_value actual_value".split()
    for batch in split_by_import_date(Dataset(spark, data_dir).sales, go_live):
        sale_edits.merge_sale_edits(warehouse, batch)
        snapshots.append(warehouse[schema.FCT_SALES].read().select(output_cols))
    return classify_merge_actions(*snapshots, schema.FCT_SALES.key)


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Return sales by month and compound after an initial build and an incremental refresh of affected months."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_by_import_date(Dataset(spark, data_dir).sales, go_live):
        monthly_sales.refresh(warehouse, batch)
    return warehouse[monthly_sales.MONTHLY_SALES].read()
