"""Database-style constraint checks, implemented as queries that return the violating rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.errors import DataError
from leadhouse.operators.merge import filter_new_rows
from leadhouse.operators.shaping import stack, union_all
from leadhouse.schema import TableSpec
from leadhouse.scratch import materialize

MAX_ERROR_EXAMPLES = 5


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. `broken` is a SQL predicate that is true on violation and never null."""

    column: str
    reason: str
    broken: str


def required(column: str) -> Rule:
    """Build a NOT NULL rule for the column."""
    return Rule(column, "missing", f"{column} IS NULL")


def within(column: str, low: float, high: float) -> Rule:
    """Build an exclusive range rule for a double column. Null and NaN pass, since they are filled later."""
    value_sql = f"coalesce(nanvl({column}, 0D), 0D)"
    return Rule(
        column, "out_of_range", f"({value_sql} <= {low!r}D OR {value_sql} >= {high!r}D)"
    )


def any_violation_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true when a row violates at least one rule."""
    return " OR ".join(rule.broken for rule in rules)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that satisfy every rule."""
    return df.where(f"NOT ({any_violation_sql(rules)})")


def filter_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the invalid rows with all their columns, plus a `reason` listing every violation."""
    reasons = ", ".join(
        f"if({rule.broken}, '{rule.column} {rule.reason}', NULL)" for rule in rules
    )
    return df.where(any_violation_sql(rules)).selectExpr(
        "*", f"concat_ws('; ', {reasons}) AS reason"
    )


def find_violations(
    df: DataFrame, rules: Sequence[Rule], *id_columns: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the `id_columns`, `column_name` and `reason`."""
    checks = stack(
        "column_name, reason, broken",
        [f"'{rule.column}', '{rule.reason}', {rule.broken}" for rule in rules],
    )
    return (
        df.where(any_violation_sql(rules))
        .selectExpr(*id_columns, checks)
        .where("broken")
        .drop("broken")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate `key_value` with its `row_count` and `distinct_rows`.

    Grouping by all columns first spreads a hot key's versions across all tasks.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        row_counts.groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where("key_value IS NULL OR row_count > 1")
    )


@dataclass(frozen=True)
class ChildTable:
    """Rows to validate, with a mapping from each foreign-key column to its parent table name."""

    name: str
    rows: DataFrame
    parents: Mapping[str, str]

    @classmethod
    def of(cls, spec: TableSpec, df: DataFrame) -> ChildTable:
        """Build a `ChildTable` from a warehouse table's rows and declared foreign keys."""
        return cls(
            spec.name,
            df,
            {column: parent.name for column, parent in spec.foreign_keys.items()},
        )


def find_orphan_keys(
    children: Sequence[ChildTable], parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return orphaned foreign-key values as `table_name`, `column_name`, `missing_value`, `row_count`.

    `parent_keys` holds a single-column DataFrame per parent. Null values pass. Each child is scanned once
    and reduced to its distinct values before the single join that checks all relationships.
    """
    references = union_all(_unpivot_foreign_keys(child) for child in children).where(
        "missing_value IS NOT NULL"
    )
    reference_counts = references.groupBy(
        "table_name", "column_name", "parent", "missing_value"
    ).agg(F.count("*").alias("row_count"))
    existing_keys = union_all(
        keys.select(
            F.lit(parent).alias("parent"), keys[0].cast("bigint").alias("missing_value")
        )
        for parent, keys in parent_keys.items()
    )
    return filter_new_rows(
        materialize(reference_counts), existing_keys, ["parent", "missing_value"]
    ).drop("parent")


def _unpivot_foreign_keys(child: ChildTable) -> DataFrame:
    values = [
        f"'{child.name}', '{name}', '{parent}', bigint({name})"
        for name, parent in child.parents.items()
    ]
    return child.rows.selectExpr(
        stack("table_name, column_name, parent, missing_value", values)
    )


def raise_if_not_empty(
    violations: DataFrame, error_class: type[DataError], message: str
) -> None:
    """Raise `error_class` with a few example rows if `violations` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise error_class(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
