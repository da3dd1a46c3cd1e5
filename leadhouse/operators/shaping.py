"""Helpers for building DataFrames and conforming them to a schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse.schema import parse_column_types


def conform_to_schema(rows: DataFrame, ddl: str) -> DataFrame:
    """Select the schema's columns by name and cast them. In ANSI mode, an invalid cast raises an error."""
    return rows.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in parse_column_types(ddl).items()
        ]
    )


def complete_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in `columns` (default: all). Unlike `dropna`, this filter is pushed down to the scan."""
    return rows.where(
        " AND ".join(f"{name} IS NOT NULL" for name in columns or rows.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding each one's label as a new first column."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def stack(columns: str, rows: Sequence[str]) -> str:
    """Build a SQL `stack` expression that unpivots each input row. Each entry in `rows` lists one value per column."""
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"


def empty_query_sql(ddl: str) -> str:
    """Build a SQL query that returns no rows and has the given schema."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in parse_column_types(ddl).items()
    )
    return f"SELECT {null_columns} WHERE false"


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Inline a few rows in the query plan, so that the optimizer knows their size and no Python worker starts."""
    if not rows:
        return spark.sql(empty_query_sql(ddl))
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(parse_column_types(ddl))), ddl
    )


def date_series(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one `full_date` row per day in the inclusive range, or no rows if the range is reversed."""
    days = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return days.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    )
