"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory deletes the old files before the new ones exist. Each write therefore goes
to a new, numbered subdirectory and is committed only once Spark writes its `_SUCCESS` marker:

    fct_leads/
        table.json                        table metadata: columns and keys
        00000001-all/slice=0/...          overwrites the whole table
        00000002-slices/slice=0/...       overwrites the partitions (slices) it has a directory for
        00000003-add-<batch>/slice=0/...  appends rows, replacing any earlier attempt at the same batch

Writes never delete files, so previously read DataFrames stay valid. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse.errors import SchemaMismatchError
from leadhouse.operators import merge
from leadhouse.operators.shaping import conform_to_schema, empty_query_sql
from leadhouse.schema import TableSpec, parse_column_types
from leadhouse.scratch import write_with_count
from leadhouse.sources.folders import Folder

TABLE_METADATA_FILE = "table.json"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
TARGET_FILE_BYTES = 128 << 20

# Partition values to select, or None for the whole table.
PartitionFilter = Collection[str] | None


class _Part(NamedTuple):
    folder: str
    action: str
    slice: str | None


class CompactionResult(NamedTuple):
    """The number of data files before and after compaction."""

    files_before: int
    files_after: int


def _parse_write_number(write: str) -> int:
    return int(write.partition("-")[0])


class Table:
    """A versioned Parquet table. `on_write` is called with the table and subdirectory after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        on_write: Callable[[Table, str], None] | None = None,
    ):
        self._on_write = on_write
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        on_write: Callable[[Table, str], None] | None = None,
    ) -> Table:
        """Open an existing table using its stored metadata."""
        metadata = json.loads(Folder(spark, path).read_text(TABLE_METADATA_FILE))
        namespace, name = path.split("/")[-2:]
        ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in metadata["columns"].items()
        )
        parents = {
            column: TableSpec(namespace, parent, ddl="")
            for column, parent in metadata["foreign_keys"].items()
        }
        key = tuple(metadata["primary_key"])
        required = tuple(metadata["required"])
        return cls(
            spark,
            TableSpec(
                namespace, name, ddl, key, required, parents, metadata["slicing"]
            ),
            path,
            on_write,
        )

    def create(self) -> None:
        """Create the table if it does not exist. An existing table must match the spec and keeps its data."""
        metadata = {
            "columns": parse_column_types(self.spec.ddl),
            "primary_key": list(self.spec.key),
            "required": list(self.spec.required),
            "foreign_keys": {
                column: parent.name for column, parent in self.spec.foreign_keys.items()
            },
            "slicing": self.spec.slicing,
        }
        if not self.folder.has(TABLE_METADATA_FILE):
            self.folder.write_text(TABLE_METADATA_FILE, json.dumps(metadata, indent=2))
        elif self.declaration() != metadata:
            raise SchemaMismatchError(
                f"{self.folder.path} was declared as {self.declaration()}"
            )

    def declaration(self) -> dict:
        """Return the metadata stored when the table was created, including its columns and keys."""
        return json.loads(self.folder.read_text(TABLE_METADATA_FILE))

    def read(self, partitions: PartitionFilter = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read_folders(self.live_folders(partitions))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table for a join with `df`, pruning to the matching partitions if there are several."""
        return self.read(self.slices_of(df) if len(self.slices()) > 1 else None)

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows written after `version`, including rows that were rewritten unchanged."""
        return self._read_folders(
            [
                folder
                for folder in self.live_folders()
                if _parse_write_number(folder) > version
            ]
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(map(_parse_write_number, self._finished_writes()), default=0)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows appended under `batch_id` that have not since been compacted or rewritten."""
        return self._read_folders(
            [
                part.folder
                for part in self._parts()[0]
                if part.action == f"add-{batch_id}"
            ]
        )

    def slices_of(self, df: DataFrame) -> PartitionFilter:
        """Collect the partition values of `df`. The partition expression bounds their cardinality."""
        if not self.spec.slicing:
            return None
        return set(df.selectExpr(f"collect_set({self.spec.slicing})").first()[0])

    def replace(self, df: DataFrame, partitions: PartitionFilter = None) -> int:
        """Overwrite the table, or only the given partitions, and return the number of rows written."""
        if partitions is None:
            return self._write(df, "all")
        return self._write(df, "slices", partitions) if partitions else 0

    def append(self, df: DataFrame, batch_id: str | None = None) -> int:
        """Append `df` and return its row count.

        Appends with a `batch_id` are idempotent: a retry replaces the earlier attempt, or is skipped if the
        table has since been compacted or rewritten.
        """
        if batch_id is not None and not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(
                f"a batch name has only letters, digits, '.', '_' and '-', not {batch_id!r}"
            )
        if batch_id is not None and self._is_absorbed(f"add-{batch_id}"):
            return df.count()
        return self._write(df, f"add-{batch_id or uuid.uuid4().hex}")

    def append_new(self, df: DataFrame, partitions: PartitionFilter = None) -> int:
        """Append the rows whose key is not yet in the table and return their count.

        Pass the `partitions` of `df`, if already known, to avoid an extra scan.
        """
        existing_df = (
            self.read_near(df) if partitions is None else self.read(partitions)
        )
        return self.append(merge.filter_new_rows(df, existing_df, self.spec.key))

    def upsert(self, df: DataFrame, partitions: PartitionFilter = None) -> None:
        """Upsert by primary key, rewriting only the affected `partitions`."""
        partitions = self.slices_of(df) if partitions is None else partitions
        self.replace(merge.upsert(self.read(partitions), df, self.spec.key), partitions)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact each partition, or an unpartitioned table, if the target size at least halves its file count."""
        sizes = self._file_sizes()
        target_counts = {
            name: max(math.ceil(sum(files) / target_file_bytes), 1)
            for name, files in sizes.items()
        }
        to_compact = {
            name: count
            for name, count in target_counts.items()
            if len(sizes[name]) >= 2 * count
        }
        if None in to_compact:
            self.replace(self.read().repartition(to_compact[None]))
        elif to_compact:
            range_cols = F.expr(self.spec.slicing), *self.spec.columns
            df = self.read(to_compact).repartitionByRange(
                sum(to_compact.values()), *range_cols
            )
            self._write(df, "slices", to_compact, rebalance=False)
        return CompactionResult(
            *(
                sum(map(len, listing.values()))
                for listing in (sizes, self._file_sizes())
            )
        )

    def slices(self) -> set[str]:
        """Return the partition values in the current snapshot."""
        return {part.slice for part in self._parts()[0] if part.slice}

    def batches(self) -> set[str]:
        """Return the batch IDs of all committed appends."""
        actions = (write.partition("-")[2] for write in self._finished_writes())
        return {
            action.removeprefix("add-")
            for action in actions
            if action.startswith("add-")
        }

    def live_folders(self, partitions: PartitionFilter = None) -> list[str]:
        """Return the subdirectories that make up the current snapshot."""
        return [
            part.folder
            for part in self._parts()[0]
            if partitions is None or part.slice in partitions
        ]

    def superseded_folders(self) -> list[str]:
        """Return the superseded or abandoned subdirectories that a retention job may delete.

        An append's `_SUCCESS` marker records its batch, so if it sits beside the data, only the data files are listed.
        """
        committed = self._finished_writes()
        latest = max(committed, default="")
        abandoned = {
            write for write in self.folder.glob("[0-9]*") if write < latest
        } - set(committed)
        superseded = [
            (
                f"{part.folder}/*.parquet"
                if part.action.startswith("add-") and not part.slice
                else part.folder
            )
            for part in self._parts()[1]
        ]
        return sorted([*abandoned, *superseded])

    def _is_absorbed(self, action: str) -> bool:
        actions = [write.partition("-")[2] for write in self._finished_writes()]
        return action in actions and not {"all", "slices"}.isdisjoint(
            actions[actions.index(action) :]
        )

    def _file_sizes(self) -> dict[str | None, list[int]]:
        sizes = defaultdict(list)
        for part in self._parts()[0]:
            sizes[part.slice] += self.folder.sizes(f"{part.folder}/*.parquet")
        return sizes

    def _read_folders(self, names: Collection[str]) -> DataFrame:
        if not names:
            return self.spark.sql(empty_query_sql(self.spec.ddl))
        return self.spark.read.schema(self.spec.ddl).parquet(
            *[f"{self.folder.path}/{name}" for name in names]
        )

    def _finished_writes(self) -> list[str]:
        return [name.partition("/")[0] for name in self.folder.glob("*/_SUCCESS")]

    def _parts(self) -> tuple[list[_Part], list[_Part]]:
        """Split the parts of all committed writes into live parts and those superseded by a later write."""
        writes = self._finished_writes()
        partitions_by_write = defaultdict(list)
        for name in self.folder.glob("*/slice=*") if self.spec.slicing else []:
            write, _, value = name.partition("/slice=")
            partitions_by_write[write].append(value)

        live = []
        superseded = []
        later_actions = set()
        overwritten_partitions = set()
        for write in reversed(writes):
            action = write.partition("-")[2]
            parts = [
                _Part(f"{write}/slice={value}", action, value)
                for value in partitions_by_write[write]
            ]
            for part in parts if self.spec.slicing else [_Part(write, action, None)]:
                is_superseded = (
                    part.slice in overwritten_partitions
                    or later_actions & {"all", action}
                )
                (superseded if is_superseded else live).append(part)
            if action == "slices":
                overwritten_partitions.update(partitions_by_write[write])
            else:
                later_actions.add(action)
        return sorted(live), superseded

    def _write(
        self,
        df: DataFrame,
        action: str,
        partitions: Collection[str] = (),
        rebalance: bool = True,
    ) -> int:
        self.create()
        used_versions = map(_parse_write_number, self.folder.glob("[0-9]*"))
        write = f"{max(used_versions, default=0) + 1:08d}-{action}"
        # A partition that ends up empty still needs a directory to supersede its previous data.
        for value in partitions:
            self.folder.make(f"{write}/slice={value}")

        df, partition_cols = conform_to_schema(df, self.spec.ddl), []
        if self.spec.slicing:
            partition_expr = F.expr(self.spec.slicing)
            if partitions:
                # A row outside the target partitions would create a directory that supersedes its whole partition.
                error_expr = F.raise_error(
                    f"a row for {self.spec.name} lies outside the slices being replaced"
                )
                partition_expr = F.when(
                    partition_expr.isin(sorted(partitions)), partition_expr
                ).otherwise(error_expr)
            df, partition_cols = df.withColumn("slice", partition_expr), ["slice"]
            df = df.hint("rebalance", "slice") if rebalance else df
        path = f"{self.folder.path}/{write}"
        row_count = write_with_count(
            df,
            lambda writer: writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
                path, "append", partition_cols
            ),
        )
        if self._on_write:
            self._on_write(self, write)
        return row_count
