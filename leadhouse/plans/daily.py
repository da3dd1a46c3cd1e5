"""Daily incremental load of leads and sales into two type dimensions and two fact tables.

A run stages all tables and records a checkpoint before publishing, parent tables first. If it fails
during staging, no watermark has advanced and the retry starts from scratch. If it fails during
publishing, watermarks may have advanced, so the retry republishes the same staged batch. The retry
then starts a new run, unless the source rows are unchanged since the failed run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.errors import OrphanKeyError
from leadhouse.operators.constraints import (
    ChildTable,
    find_orphan_keys,
    raise_if_not_empty,
)
from leadhouse.operators.shaping import literal_rows, union_all
from leadhouse.plans import extract
from leadhouse.plans.cleaning import clean_sales
from leadhouse.plans.dimensions import LABEL_STAGING, publish_labels, stage_labels
from leadhouse.plans.extract import Source
from leadhouse.plans.facts import (
    LEADS,
    LENIENT_OPTIONS,
    SALES,
    BatchCounts,
    LoadOptions,
    progress,
    publish_facts,
    source_files,
    stage_facts,
)
from leadhouse.plans.setup import copy_missing_lists
from leadhouse.schema import TableSpec
from leadhouse.session import run_in_parallel
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGED_RUNS = TableSpec(
    "audit",
    "staged_runs",
    """run_no int, table_name string, extracted bigint, rejected bigint, staged bigint, rows_before bigint,
    source_state string""",
)
LOAD_RUNS = TableSpec(
    "audit",
    "load_runs",
    """run_no int, table_name string, extracted bigint, rejected bigint, inserted bigint, overwritten bigint,
    total_rows bigint""",
)
LOAD_ORPHANS = TableSpec(
    "audit",
    "load_orphans",
    "run_no int, table_name string, column_name string, missing_value bigint, row_count bigint",
)

# Maps each target table to its staging table.
STAGING = {**LABEL_STAGING, LEADS.facts: LEADS.staging, SALES.facts: SALES.staging}


def _log_published_table(table_name: str) -> None:
    log.debug("published %s", table_name)


def _tables_with_staged_rows(counts: Sequence[BatchCounts]) -> list[TableSpec]:
    """Return the tables with rows staged in this run. Other staging tables may hold a stale batch."""
    table_names = {count.table_name for count in counts if count.staged}
    return [spec for spec in STAGING if spec.name in table_names]


def _combine_source_states(*sources: Source) -> str | None:
    states = [source.state for source in sources]
    return "; ".join(states) if all(states) else None


class _LoadRun:
    """The warehouse's next incomplete load run, either new or resumed."""

    def __init__(self, warehouse: Warehouse, options: LoadOptions):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.options = options
        self.number = len(warehouse[LOAD_RUNS].batches()) + 1
        self.batch = f"run-{self.number}"

    def is_staged(self) -> bool:
        return self.batch in self.warehouse[STAGED_RUNS].batches()

    def saw(self, leads: Source, sales: Source) -> bool:
        """Return whether the run was staged from exactly these source rows."""
        state = _combine_source_states(leads, sales)
        return (
            state is not None
            and state == self._recorded(STAGED_RUNS).first().source_state
        )

    def stage(self, leads: Source, sales: Source) -> None:
        lead_counts, sale_counts, rows_before = run_in_parallel(
            self.spark,
            partial(self._stage_leads, leads),
            partial(self._stage_sales, sales),
            self._label_counts,
        )
        rows_before |= self._fact_counts()
        counts = [*lead_counts, *sale_counts]
        if self.options.fail_on_orphans and self._report_orphans(
            _tables_with_staged_rows(counts)
        ):
            raise_if_not_empty(
                self._recorded(LOAD_ORPHANS),
                OrphanKeyError,
                f"{self.batch} breaks foreign keys",
            )
        self._record(
            STAGED_RUNS,
            [
                (
                    *count,
                    rows_before[count.table_name],
                    _combine_source_states(leads, sales),
                )
                for count in counts
            ],
        )

    def publish(self, on_published: Callable[[str], None]) -> DataFrame:
        counts = self._recorded(STAGED_RUNS).take(len(STAGING))
        targets = _tables_with_staged_rows(counts)
        run_in_parallel(
            self.spark,
            partial(self._write_tables, targets, on_published),
            partial(self._report_orphans, targets),
        )
        label_counts, fact_counts = run_in_parallel(
            self.spark, self._label_counts, self._fact_counts
        )
        rows_after = label_counts | fact_counts
        metrics = []
        for count in counts:
            name = count.table_name
            inserted = rows_after[name] - count.rows_before
            log.info(
                "%s loaded %d rows into %s, of which %d are new",
                self.batch,
                count.staged,
                name,
                inserted,
            )
            metrics.append(
                (
                    name,
                    count.extracted,
                    count.rejected,
                    inserted,
                    count.staged - inserted,
                    rows_after[name],
                )
            )
        self._record(LOAD_RUNS, metrics)
        return self._recorded(LOAD_RUNS)

    def _write_tables(
        self, targets: Sequence[TableSpec], on_published: Callable[[str], None]
    ) -> None:
        dimensions = [spec for spec in LABEL_STAGING if spec in targets]
        run_in_parallel(
            self.spark,
            *(partial(publish_labels, self.warehouse, spec) for spec in dimensions),
        )
        for spec in dimensions:
            on_published(spec.name)
        for feed in (LEADS, SALES):
            if feed.facts in targets:
                publish_facts(self.warehouse, feed)
                on_published(feed.facts.name)

    def _stage_leads(self, leads: Source) -> list[BatchCounts]:
        counts, _ = stage_facts(self.warehouse, LEADS, leads, self.batch, self.options)
        cleaned = self.warehouse[LEADS.staging].read()
        return [
            counts,
            self._stage_labels(schema.DIM_LEAD_TYPE, cleaned, "lead_id", counts),
        ]

    def _stage_sales(self, sales: Source) -> list[BatchCounts]:
        counts, valid_sales = stage_facts(
            self.warehouse, SALES, sales, self.batch, self.options
        )
        cleaned = clean_sales(valid_sales, self.options.null_text)
        return [
            counts,
            self._stage_labels(schema.DIM_PROPERTY_TYPE, cleaned, "sale_id", counts),
        ]

    def _stage_labels(
        self,
        dimension: TableSpec,
        cleaned: DataFrame,
        record_id_col: str,
        fact_counts: BatchCounts,
    ) -> BatchCounts:
        has_valid_rows = fact_counts.extracted > fact_counts.rejected
        label_count = (
            stage_labels(self.warehouse, dimension, cleaned, record_id_col)
            if has_valid_rows
            else 0
        )
        return BatchCounts(dimension.name, label_count, 0, label_count)

    def _report_orphans(self, targets: Sequence[TableSpec]) -> int:
        """Record and count foreign keys in the staged facts that have no existing or staged parent row."""
        staged = {spec: self.warehouse[STAGING[spec]].read() for spec in targets}
        fact_specs = [spec for spec in targets if spec.foreign_keys]
        if not fact_specs:
            return 0

        def read_parent_keys(parent: TableSpec) -> DataFrame:
            referenced_keys = union_all(
                staged[spec].select(column).toDF(*parent.key)
                for spec in fact_specs
                for column, referenced_table in spec.foreign_keys.items()
                if referenced_table is parent
            )
            dfs = [
                self.warehouse[parent].read_near(referenced_keys),
                *([staged[parent]] if parent in staged else []),
            ]
            return union_all(df.select(*parent.key) for df in dfs)

        parents = {
            parent for spec in fact_specs for parent in spec.foreign_keys.values()
        }
        orphans = find_orphan_keys(
            [ChildTable.of(spec, staged[spec]) for spec in fact_specs],
            {parent.name: read_parent_keys(parent) for parent in parents},
        )
        return self.warehouse[LOAD_ORPHANS].append(
            orphans.withColumn("run_no", F.lit(self.number)), self.batch
        )

    def _label_counts(self) -> dict[str, int]:
        return dict(self.warehouse.row_counts(LABEL_STAGING).take(len(LABEL_STAGING)))

    def _fact_counts(self) -> dict[str, int]:
        leads, sales = run_in_parallel(
            self.spark,
            *(partial(progress, self.warehouse, feed) for feed in (LEADS, SALES)),
        )
        return {LEADS.facts.name: leads.row_count, SALES.facts.name: sales.row_count}

    def _record(self, spec: TableSpec, rows: Sequence[tuple]) -> None:
        audit_df = literal_rows(
            self.spark, [(self.number, *row) for row in rows], spec.ddl
        )
        self.warehouse[spec].append(audit_df.coalesce(1), self.batch)

    def _recorded(self, spec: TableSpec) -> DataFrame:
        return self.warehouse[spec].read().where(F.col("run_no") == self.number)


def load_warehouse(
    warehouse: Warehouse,
    leads: DataFrame | Source,
    sales: DataFrame | Source,
    options: LoadOptions = LENIENT_OPTIONS,
    on_published: Callable[[str], None] = _log_published_table,
) -> DataFrame:
    """Resume any interrupted run, then run one incremental load. Returns one row of counts per table.

    `on_published` is called with each table's name after it is written. Counts are recorded in `LOAD_RUNS`,
    orphan foreign keys in `LOAD_ORPHANS`, and rejected rows in the quarantine tables.
    """
    run = _LoadRun(warehouse, options)
    sources = (Source.of(leads), Source.of(sales))
    if run.is_staged():
        counts = run.publish(on_published)
        if run.saw(*sources):
            return counts
        run = _LoadRun(warehouse, options)
    run.stage(*sources)
    return run.publish(on_published)


def run_daily_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_date: date | None = None,
    options: LoadOptions = LENIENT_OPTIONS,
    on_published: Callable[[str], None] = _log_published_table,
) -> DataFrame:
    """Load rows imported on or before `run_date` from `source_dir` into the warehouse at `warehouse_dir`.

    Creates the warehouse if needed, seeding the two type dimensions from the source lookup tables.
    """
    source = Dataset(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir).create()
    leads, sales, _ = run_in_parallel(
        spark,
        partial(source_files, warehouse, LEADS, source.leads, run_date),
        partial(source_files, warehouse, SALES, source.sales, run_date),
        partial(copy_missing_lists, warehouse, source, LABEL_STAGING),
    )
    return load_warehouse(warehouse, leads, sales, options, on_published)


def read_watermarks(warehouse: Warehouse) -> tuple[datetime, datetime, date]:
    """Return the watermarks for the next load, in `extract.WATERMARK_SCHEMA` order."""
    (reservation_watermark,) = progress(warehouse, SALES).marks.values()
    return *progress(warehouse, LEADS).marks.values(), reservation_watermark.date()


def catch_up(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    start_date: date,
    end_date: date,
    options: LoadOptions = LENIENT_OPTIONS,
) -> DataFrame:
    """Backfill an inclusive date range in order. Returns fact row counts and watermarks after each daily load."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_stats = []
    for run_date in (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ):
        run_daily_load(spark, source_dir, warehouse_dir, run_date, options)
        row_counts = [progress(warehouse, feed).row_count for feed in (LEADS, SALES)]
        daily_stats.append((run_date, *row_counts, *read_watermarks(warehouse)))
    return literal_rows(
        spark,
        daily_stats,
        f"run_date date, lead_rows bigint, sale_rows bigint, {extract.WATERMARK_SCHEMA}",
    )
