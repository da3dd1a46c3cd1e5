"""Skew-tolerant window functions that do not need a whole group in one task.

A standard window sends every row of a key to the same task, and one broker's account can hold a third of
the leads. `OrderedGroups` splits each large group into consecutive chunks, evaluates the window within each
chunk, and then propagates one summary row per chunk across the boundaries. Results match a standard window
regardless of where the boundaries fall.

    groups = OrderedGroups.of(leads, keys=["customer_id"], order=["created_at", "lead_id"])
    groups.with_scans(enquiry_no=row_number(), previous_enquiry=lag_row("compound_id")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadhouse.scratch import materialize, materialize_with_count

PIECE_ROWS = 100_000
# Bounds the two broadcast tables, which have at most two rows per boundary. Past this limit, chunks grow instead.
MAX_CUTS = 50_000
SAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class _ScanAggregator:
    """Functions to aggregate over a window, aggregate a whole chunk, and merge the carry from earlier chunks."""

    over: Callable[[Column, WindowSpec], Column]
    piece: Callable[[Column, Column, bool], Column]
    merge: Callable[[Column, Column], Column]


def _last_non_null_by(value: Column, place: Column, backward: bool) -> Column:
    return (F.min_by if backward else F.max_by)(value, F.when(value.isNotNull(), place))


_SUM = _ScanAggregator(
    over=lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0)),
    piece=lambda value, place, backward: F.sum(value),
    merge=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
)
_MAX = _ScanAggregator(
    over=lambda value, window: F.max(value).over(window),
    piece=lambda value, place, backward: F.max(value),
    merge=F.greatest,
)
_LAST_NON_NULL = _ScanAggregator(
    over=lambda value, window: F.last(value, ignorenulls=True).over(window),
    piece=_last_non_null_by,
    merge=F.coalesce,
)


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregate from the start of a group to each row, or backward from its end."""

    fold: _ScanAggregator
    value: Column
    backward: bool = False
    inclusive: bool = True

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the scan as a standard window expression."""
        return self.fold.over(
            self.value, _cumulative_window(keys, order, self.backward, self.inclusive)
        )


class _OffsetScan(Scan):
    """A scan that uses lag/lead to avoid a reverse sort. Valid only for values that are never null."""

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        adjacent = F.lead(self.value) if self.backward else F.lag(self.value)
        return adjacent.over(Window.partitionBy(*keys).orderBy(*order))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def running_sum(
    value: Column | str, *, backward: bool = False, inclusive: bool = True
) -> Scan:
    """Compute the cumulative sum, or 0 if there are no values to add."""
    return Scan(_SUM, _to_column(value), backward, inclusive)


def row_number() -> Scan:
    """Number the rows within each group, starting at 1."""
    return running_sum(F.lit(1))


def max_before(value: Column | str) -> Scan:
    """Compute the maximum over the preceding rows, excluding the current row."""
    return Scan(_MAX, _to_column(value), inclusive=False)


def forward_fill(value: Column | str) -> Scan:
    """Take the nearest non-null value at or before the current row."""
    return Scan(_LAST_NON_NULL, _to_column(value))


def backward_fill(value: Column | str) -> Scan:
    """Take the nearest non-null value at or after the current row."""
    return Scan(_LAST_NON_NULL, _to_column(value), backward=True)


def lag_row(*columns: str) -> Scan:
    """Take the previous row's columns as a struct, which is null only on a group's first row."""
    return _OffsetScan(_LAST_NON_NULL, F.struct(*columns), inclusive=False)


def lead_row(*columns: str) -> Scan:
    """Take the next row's columns as a struct, which is null only on a group's last row."""
    return _OffsetScan(
        _LAST_NON_NULL, F.struct(*columns), backward=True, inclusive=False
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first."""

    pieces: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Materialize `rows` and split large groups into chunks. `order` must be unique within a group.

        Null is treated as a regular key value. If `keys` is empty, all rows form one group.
        """
        if not keys:
            rows = rows.withColumn("_all", F.lit(0))
            keys = ["_all"]
        rows, row_count = materialize_with_count(rows)
        if row_count > PIECE_ROWS:
            boundaries, boundary_count = materialize_with_count(
                _sample_chunk_boundaries(rows, row_count, keys, order)
            )
            if boundary_count:
                return cls(
                    _assign_chunk_ids(rows, boundaries, boundary_count, keys, order),
                    keys,
                    order,
                    is_cut=True,
                )
        return cls(rows, keys, order, is_cut=False)

    @property
    def rows(self) -> DataFrame:
        """The rows, with a column for each scan applied so far."""
        return self.pieces.drop("_piece", "_all")

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows. Later scans see only the matching rows and need no additional shuffle."""
        return replace(self, pieces=self.pieces.where(condition))

    def with_scans(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        partition = [*self.keys, "_piece"] if self.is_cut else self.keys
        scanned = self.pieces.withColumns(
            {name: scan.within(partition, self.order) for name, scan in scans.items()}
        )
        if self.is_cut:
            merged_columns = {
                name: scan.fold.merge(F.col(name), F.col(f"_carried.{name}"))
                for name, scan in scans.items()
            }
            scanned = (
                scanned.join(
                    F.broadcast(self._carries(scans)),
                    F.struct(*partition) == F.col("_into"),
                    "left",
                )
                .withColumns(merged_columns)
                .drop("_into", "_carried")
            )
        return replace(self, pieces=scanned)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Return each chunk's carry: every scan's aggregate over the group's preceding chunks, in scan order."""
        sort_key = F.struct(*self.order)
        chunk_totals = (
            self.pieces.where("_piece IS NOT NULL")
            .groupBy(*self.keys, "_piece")
            .agg(
                *[
                    s.fold.piece(s.value, sort_key, s.backward).alias(name)
                    for name, s in scans.items()
                ]
            )
        )
        carry_columns = [
            scan.fold.over(
                F.col(name),
                _cumulative_window(self.keys, ["_piece"], scan.backward, False),
            ).alias(name)
            for name, scan in scans.items()
        ]
        chunk_key = F.struct(*self.keys, "_piece")
        return chunk_totals.select(
            chunk_key.alias("_into"), F.struct(*carry_columns).alias("_carried")
        )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], backward: bool, inclusive: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if backward else F.asc, order)
    )
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _sample_chunk_boundaries(
    rows: DataFrame, row_count: int, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sample boundaries about one chunk apart. Sampling affects only how balanced the chunks are."""
    chunk_size = max(PIECE_ROWS, 2 * row_count // MAX_CUTS)
    samples_per_chunk = min(SAMPLES_PER_CHUNK, chunk_size)
    return (
        rows.select(F.struct(*keys).alias("_group"), F.struct(*order).alias("_cut"))
        .sample(samples_per_chunk / chunk_size, seed=0)
        .withColumn(
            "_nth", F.row_number().over(Window.partitionBy("_group").orderBy("_cut"))
        )
        .where(F.col("_nth") % samples_per_chunk == 0)
        .limit(MAX_CUTS)
    )


def _assign_chunk_ids(
    rows: DataFrame,
    boundaries: DataFrame,
    boundary_count: int,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the chunk id `_piece`: the number of the group's boundaries at or before the row, or null if unsplit."""
    group_boundaries = boundaries.groupBy("_group").agg(
        F.sort_array(F.collect_list("_cut")).alias("_cuts")
    )
    group_boundaries = group_boundaries.withColumn("_piece", F.lit(0))
    in_group = F.struct(*keys) == F.col("_group")
    unsplit = rows.join(F.broadcast(boundaries), in_group, "left_anti").withColumn(
        "_piece", F.lit(None).cast("int")
    )
    rows = rows.join(F.broadcast(group_boundaries), in_group)
    # Unroll the binary search so that it stays in generated code and the array is never copied per row.
    for bit in reversed(range(boundary_count.bit_length())):
        candidate_id = F.col("_piece") + (1 << bit)
        reached_boundary = F.get("_cuts", candidate_id - 1) <= F.struct(*order)
        rows = rows.withColumn(
            "_piece", F.when(reached_boundary, candidate_id).otherwise(F.col("_piece"))
        )
    # Materialize so that the search runs once and the optimizer cannot inline its steps into a later filter.
    return unsplit.union(materialize(rows.drop("_group", "_cuts")))
