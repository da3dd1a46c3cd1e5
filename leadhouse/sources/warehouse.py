"""Warehouse storage, with one directory per namespace and one subdirectory per table."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.errors import SchemaMismatchError
from leadhouse.operators.shaping import literal_rows, empty_query_sql, union_all
from leadhouse.schema import TableSpec
from leadhouse.scratch import new_scratch_dir
from leadhouse.sources.folders import Folder
from leadhouse.sources.summaries import list_stale_summaries
from leadhouse.sources.tables import TABLE_METADATA_FILE, Table

NAMESPACES = ("source", "staging", "warehouse", "audit")
SETTINGS_FILE = "warehouse.json"
DEFAULT_SETTINGS = {"id_slice_bits": 18}

# The tables that `Warehouse.register` makes available to Spark SQL.
CATALOG_TABLES = (
    schema.SOURCE_LEADS,
    schema.SOURCE_SALES,
    schema.STG_LEADS,
    schema.STG_SALES,
    schema.STG_LEAD_TYPE,
    schema.STG_PROPERTY_TYPE,
    *schema.WAREHOUSE_TABLES,
    schema.REJECTED_LEADS,
    schema.REJECTED_SALES,
)


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`, which holds all persistent state. Open a table with `warehouse[FCT_LEADS]`."""

    spark: SparkSession
    root: str
    _own_writes: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.slicing:
            spec = replace(spec, slicing=spec.slicing.format(**self._settings()))
        return Table(
            self.spark,
            spec,
            f"{self.root}/{spec.namespace}/{spec.name}",
            self._after_write,
        )

    def create(self, id_slice_bits: int | None = None) -> Warehouse:
        """Create the namespaces and the ten warehouse tables. Existing tables keep their data.

        An ID range partition holds 2**`id_slice_bits` IDs. Smaller partitions mean smaller rewrites but more
        files. The setting cannot be changed once a table exists.
        """
        root = Folder(self.spark, self.root)
        if id_slice_bits not in (None, self._settings()["id_slice_bits"]):
            if self.stored_tables():
                raise SchemaMismatchError(
                    f"{self.root} already has tables with {self._settings()}"
                )
            root.write_text(SETTINGS_FILE, json.dumps({"id_slice_bits": id_slice_bits}))
        for namespace in NAMESPACES:
            root.make(namespace)
        for spec in schema.WAREHOUSE_TABLES:
            self[spec].create()
        return self

    def register(self, prefix: str) -> None:
        """Register each namespace as the Spark SQL database `<prefix>_<namespace>`, with a view per table.

        Every later write from a session that shares this catalog updates the table's view, so readers always
        see current data without a manual refresh.
        """
        for namespace in NAMESPACES:
            # Dropping a database deletes its location, so keep that separate from the table data.
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{prefix}_{namespace}` LOCATION {{folder}}",
                folder=f"{self.root}/catalog/{prefix}_{namespace}",
            )
            if not Folder(self.spark, self.root).has(f"catalog/{prefix}_{namespace}"):
                raise ValueError(
                    f"the database {prefix}_{namespace} exists, and is not this warehouse's"
                )
        for spec in CATALOG_TABLES:
            self._point_view(f"{prefix}_{spec.namespace}", self[spec])

    def _point_view(self, database: str, table: Table) -> None:
        folders = ",".join(table.live_folders())
        scan_sql = f"SELECT * FROM parquet.`{table.folder.path}/{{{folders}}}`"
        view_sql = scan_sql if folders else empty_query_sql(table.spec.ddl)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{table.spec.name} AS {view_sql}"
        )

    def _after_write(self, table: Table, write: str) -> None:
        self._own_writes.add(f"{table.folder.path}/{write}")
        namespace = table.spec.namespace
        name = table.spec.name
        if any(
            (spec.namespace, spec.name) == (namespace, name) for spec in CATALOG_TABLES
        ):
            for database in Folder(self.spark, f"{self.root}/catalog").glob(
                f"*_{namespace}"
            ):
                if self.spark.catalog.databaseExists(database):
                    self._point_view(database, table)

    def _settings(self) -> dict[str, int]:
        root = Folder(self.spark, self.root)
        return (
            json.loads(root.read_text(SETTINGS_FILE))
            if root.has(SETTINGS_FILE)
            else DEFAULT_SETTINGS
        )

    def stored_tables(self) -> list[Table]:
        """Return every table in the warehouse, regardless of which job created it."""
        metadata_files = Folder(self.spark, self.root).glob(
            f"*/*/{TABLE_METADATA_FILE}"
        )
        table_dirs = [
            f"{self.root}/{path.rpartition('/')[0]}" for path in metadata_files
        ]
        return [
            Table.open(self.spark, table_dir, self._after_write)
            for table_dir in table_dirs
        ]

    def superseded_folders(self) -> list[str]:
        """Return the data and cache paths that new reads no longer use. Deleting them is left to the operator."""
        data_paths = [
            f"{table.folder.path}/{name}"
            for table in self.stored_tables()
            for name in table.superseded_folders()
        ]
        cache_dirs = map(self.memory, self.memory(".").glob("*"))
        return [
            *data_paths,
            *(
                path
                for cache_dir in cache_dirs
                for path in list_stale_summaries(cache_dir)
            ),
        ]

    def memory(self, name: str) -> Folder:
        """Return the cache directory for a table's file summaries."""
        return Folder(self.spark, f"{self.root}/summaries/{name}")

    def discard_own_superseded(self, table: Table) -> list[str]:
        """Delete the table's superseded paths written by this instance, and return the remaining ones."""
        remaining_paths = []
        for name in table.superseded_folders():
            if f"{table.folder.path}/{name.partition('/')[0]}" in self._own_writes:
                table.folder.remove(name)
            else:
                remaining_paths.append(f"{table.folder.path}/{name}")
        return remaining_paths

    def row_counts(self, specs: Iterable[TableSpec]) -> DataFrame:
        """Return the `table_name` and `row_count` of each table, using the Parquet footers."""
        specs = list(specs)
        counts_ddl = "table_name string, row_count bigint"
        zero_counts_df = literal_rows(
            self.spark, [(spec.name, 0) for spec in specs], counts_ddl
        )
        table_dfs = [
            self[spec]
            .read()
            .selectExpr(f"'{spec.name}' AS table_name", "1L AS row_count")
            for spec in specs
        ]
        return (
            union_all([zero_counts_df, *table_dfs])
            .groupBy("table_name")
            .agg(F.sum("row_count").alias("row_count"))
        )

    def describe(self) -> DataFrame:
        """Return the primary key and the column, foreign key and row counts of the ten tables, as stored."""
        metadata_by_table = {
            spec.name: self[spec].declaration() for spec in schema.WAREHOUSE_TABLES
        }
        metadata_df = literal_rows(
            self.spark,
            [
                (
                    name,
                    ",".join(metadata["primary_key"]),
                    len(metadata["columns"]),
                    len(metadata["foreign_keys"]),
                )
                for name, metadata in metadata_by_table.items()
            ],
            "table_name string, primary_key string, column_count int, foreign_keys int",
        )
        return metadata_df.join(self.row_counts(schema.WAREHOUSE_TABLES), "table_name")
