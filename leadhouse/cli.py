"""Command-line interface. A scheduler runs `load` daily; the other commands handle setup, repair and reporting."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from leadhouse.catalog import get_named_queries
from leadhouse.errors import DataError
from leadhouse.matching.merging import merge_customers
from leadhouse.operators.constraints import raise_if_not_empty
from leadhouse.plans import (
    corrections,
    csv_import,
    daily,
    database_transfer,
    dimensions,
    erasure,
    held_sales,
    monthly_sales,
    sale_edits,
    setup,
)
from leadhouse.plans.facts import LEADS, SALES, LoadOptions
from leadhouse.quality.keys import audit_warehouse
from leadhouse.session import build_session
from leadhouse.sources.csv_files import CsvFolder
from leadhouse.sources.database import Database
from leadhouse.sources.dataset import SOURCE_SCHEMAS, Dataset
from leadhouse.sources.tables import TARGET_FILE_BYTES
from leadhouse.sources.warehouse import Warehouse
from leadhouse.streaming import alerts, conversions, counts, loads, sessions
from leadhouse.streaming.jobs import LandingZone

log = logging.getLogger(__name__)

# The source tables that each streaming job reads.
STREAM_SOURCES = {
    loads.LEAD_UPSERT_JOB: ("raw_leads",),
    loads.SALE_APPEND_JOB: ("raw_sales",),
    counts.HOURLY_COUNTS_JOB: ("raw_leads",),
    counts.WEEKLY_DEMAND_JOB: ("raw_leads",),
    conversions.CONVERSIONS_JOB: ("raw_leads", "raw_sales"),
    sessions.SESSIONS_JOB: ("raw_leads",),
    alerts.ALERTS_JOB: ("raw_leads",),
}
STREAM_JOBS = {job.name: job for job in STREAM_SOURCES}


class _Argument:
    """The name and keyword arguments for one `ArgumentParser.add_argument` call."""

    def __init__(self, name: str, **settings):
        self.name, self.settings = name, settings


SOURCE = _Argument("source", help="folder of the source tables")
WAREHOUSE = _Argument("warehouse", help="folder of the warehouse")
CSV_FOLDER = _Argument("folder", help="folder of CSV files")
URL = _Argument("url", help="JDBC URL")
CONNECTIONS = _Argument(
    "--connections", type=int, default=4, help="most database connections at once"
)
TRIGGER_INTERVAL = _Argument(
    "--every", help='keep running at an interval such as "5 minutes"'
)
IMPORTED_AFTER = _Argument(
    "--after",
    type=date.fromisoformat,
    help="take only the rows imported after this day",
)
LOAD_OPTIONS = (
    _Argument(
        "--fail-on-invalid-rows",
        action="store_true",
        help="refuse a batch with rejected rows",
    ),
    _Argument(
        "--fail-on-stored-sales",
        action="store_true",
        help="refuse a batch with a sale that is stored",
    ),
    _Argument(
        "--fail-on-orphans",
        action="store_true",
        help="refuse a batch that breaks a foreign key",
    ),
    _Argument("--null-text", help="a word to store in place of missing text"),
    _Argument(
        "--look-back-days",
        type=int,
        help="read this far behind the marks, to recover late rows",
    ),
)

Command = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[_Argument]]] = {}


def _register_command(name: str, *arguments: _Argument) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return decorator


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        **{option.name: getattr(args, option.name) for option in fields(LoadOptions)}
    )


@_register_command(
    "setup",
    SOURCE,
    WAREHOUSE,
    _Argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        default=setup.SEED_DATE_RANGE,
        metavar=("FIRST", "LAST"),
    ),
    _Argument(
        "--developer",
        nargs=2,
        action="append",
        default=[],
        metavar=("ID", "NAME"),
        help="may be repeated",
    ),
    _Argument(
        "--id-slice-bits",
        type=int,
        help="store 2**BITS ids to a slice; fixed at the first setup",
    ),
)
def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse with its lookup tables, and seed the date and developer dimensions."""
    warehouse = Warehouse(spark, args.warehouse).create(args.id_slice_bits)
    setup.set_up(warehouse, Dataset(spark, args.source))
    setup.seed_calendar(warehouse, *args.days)
    developers = {int(developer_id): name for developer_id, name in args.developer}
    setup.seed_developers(warehouse, developers or setup.SEED_DEVELOPERS)
    warehouse.describe().show()


@_register_command(
    "load",
    SOURCE,
    WAREHOUSE,
    _Argument(
        "--date",
        type=date.fromisoformat,
        help="see only the rows imported through this day",
    ),
    _Argument(
        "--register", metavar="PREFIX", help="then publish the tables to Spark SQL"
    ),
    *LOAD_OPTIONS,
)
def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Complete any interrupted load, then run the daily load."""
    daily.run_daily_load(
        spark, args.source, args.warehouse, args.date, _build_load_options(args)
    ).show()
    if args.register:
        Warehouse(spark, args.warehouse).register(args.register)


@_register_command(
    "catch-up",
    SOURCE,
    WAREHOUSE,
    _Argument("first", type=date.fromisoformat),
    _Argument("last", type=date.fromisoformat),
    *LOAD_OPTIONS,
)
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a date range by running the daily load for each day."""
    daily.catch_up(
        spark,
        args.source,
        args.warehouse,
        args.first,
        args.last,
        _build_load_options(args),
    ).show(truncate=False)


@_register_command(
    "load-database",
    URL,
    WAREHOUSE,
    _Argument("--leads", default="leads", metavar="TABLE"),
    _Argument("--sales", default="sales", metavar="TABLE"),
    CONNECTIONS,
    *LOAD_OPTIONS,
)
def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily load from the lead and sale tables of a JDBC source."""
    source = Database(spark, args.url, connections=args.connections)
    warehouse = Warehouse(spark, args.warehouse)
    database_transfer.load_from_database(
        source,
        args.leads,
        args.sales,
        warehouse,
        date.today(),
        _build_load_options(args),
    ).show()


@_register_command(
    "replicate",
    WAREHOUSE,
    URL,
    _Argument(
        "--create", action="store_true", help="create the tables and copy everything"
    ),
    _Argument(
        "--full",
        action="store_true",
        help="merge all rows, not just those written since last time",
    ),
    _Argument(
        "--prune",
        action="store_true",
        help="then delete the rows that the warehouse no longer has",
    ),
    CONNECTIONS,
)
def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the warehouse to a replica database over JDBC."""
    warehouse = Warehouse(spark, args.warehouse)
    replica = Database(spark, args.url, connections=args.connections)
    if args.create:
        database_transfer.create_replica(replica)
    database_transfer.update_replica(warehouse, replica, full=args.create or args.full)
    if args.prune:
        database_transfer.prune_replica(warehouse, replica)


@_register_command("load-dimensions", SOURCE, WAREHOUSE, IMPORTED_AFTER)
def _load_dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the customer, lookup and date dimensions."""
    source = Dataset(spark, args.source, args.after)
    warehouse = Warehouse(spark, args.warehouse).create()
    dimensions.load_supporting_dimensions(
        warehouse, source, f"after-{args.after}" if args.after else "full-export"
    )
    warehouse.describe().show()


@_register_command("merge-edits", SOURCE, WAREHOUSE, IMPORTED_AFTER)
def _upsert_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert sales imported after a date into the sales fact table, including late-arriving rows and updates."""
    incoming_df = Dataset(spark, args.source, args.after).sales
    sale_edits.merge_sale_edits(Warehouse(spark, args.warehouse), incoming_df)


@_register_command("reload-corrected", SOURCE, WAREHOUSE)
def _reload_corrected(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the quarantined rows that are fixed by the source's corrections."""
    source = Dataset(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    for feed, corrections_df in (
        (LEADS, source.lead_corrections),
        (SALES, source.sale_corrections),
    ):
        corrections.reload_quarantine(warehouse, feed, corrections_df).groupBy(
            "outcome", "refused_columns"
        ).count().show()


@_register_command(
    "load-holding-sales",
    SOURCE,
    WAREHOUSE,
    _Argument("batch_no", type=int),
    IMPORTED_AFTER,
)
def _load_deferring_orphan_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the rows imported after a date, deferring each sale until its lead has been loaded."""
    source = Dataset(spark, args.source, args.after)
    held_sales.load_batch(
        Warehouse(spark, args.warehouse).create(),
        source.leads,
        source.sales,
        args.batch_no,
    )


@_register_command("merge-customers", SOURCE, WAREHOUSE)
def _merge_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge duplicate customers into one record per person, and reassign their leads to it."""
    merge_customers(
        Warehouse(spark, args.warehouse), Dataset(spark, args.source).customers
    )


@_register_command(
    "erase-dormant", SOURCE, WAREHOUSE, _Argument("cut_off", type=date.fromisoformat)
)
def _erase_dormant(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the PII of non-buyers last active before the cutoff date. Print old folders that must still be expired."""
    warehouse = Warehouse(spark, args.warehouse)
    dormant_df = erasure.dormant_customers(
        warehouse, Dataset(spark, args.source), args.cut_off
    )
    for folder in erasure.erase_customers(warehouse, dormant_df):
        print(folder)


@_register_command("refresh-months", SOURCE, WAREHOUSE, IMPORTED_AFTER)
def _refresh_monthly_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the monthly summary with the sales imported after a date."""
    incoming_df = Dataset(spark, args.source, args.after).sales
    log.info(
        "rewrote the months %s",
        sorted(monthly_sales.refresh(Warehouse(spark, args.warehouse), incoming_df)),
    )


@_register_command("import-csv", CSV_FOLDER, WAREHOUSE)
def _import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a new warehouse from the CSV files in FOLDER/leads and FOLDER/sales."""
    csv_import.first_import(spark, args.folder, args.warehouse, date.today()).show()


@_register_command(
    "stream",
    SOURCE,
    WAREHOUSE,
    _Argument("job", choices=STREAM_JOBS),
    TRIGGER_INTERVAL,
    _Argument(
        "--max-files", type=int, help="most files of a source table in one micro-batch"
    ),
)
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in the source table folders."""
    job = STREAM_JOBS[args.job]
    landing_zones = [
        LandingZone(spark, f"{args.source}/{name}.parquet", SOURCE_SCHEMAS[name])
        for name in STREAM_SOURCES[job]
    ]
    streams = [landing_zone.stream(args.max_files) for landing_zone in landing_zones]
    job.start(
        Warehouse(spark, args.warehouse), *streams, every=args.every
    ).awaitTermination()


@_register_command("watch-csv", CSV_FOLDER, WAREHOUSE, TRIGGER_INTERVAL)
def _watch_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest sales CSV files as they arrive in a folder."""
    lines_df = CsvFolder(args.folder).line_stream(spark)
    loads.SALE_CSV_INGEST_JOB.start(
        Warehouse(spark, args.warehouse), lines_df, every=args.every
    ).awaitTermination()


@_register_command("audit", WAREHOUSE)
def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if a warehouse table violates a primary key, not-null or foreign key constraint."""
    raise_if_not_empty(
        audit_warehouse(Warehouse(spark, args.warehouse)),
        DataError,
        "the warehouse breaks its keys",
    )


@_register_command(
    "compact",
    WAREHOUSE,
    _Argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES),
)
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left by repeated appends. Run only while no job is writing."""
    for table in Warehouse(spark, args.warehouse).stored_tables():
        log.info(
            "compacted %s from %d to %d files",
            table.spec.name,
            *table.compact(args.target_file_bytes),
        )


@_register_command("superseded", WAREHOUSE)
def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders superseded by later writes, so a retention job can expire them."""
    for folder in Warehouse(spark, args.warehouse).superseded_folders():
        print(folder)


@_register_command(
    "query",
    SOURCE,
    _Argument("name", choices=get_named_queries(), metavar="name"),
    _Argument("--output"),
)
def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write the full result to a new Parquet folder."""
    result_df = get_named_queries()[args.name](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadhouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument.name, **argument.settings)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if an enforced data constraint was violated."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("leadhouse").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0
