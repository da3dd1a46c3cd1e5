"""Helpers for building small source tables. Rows are dicts, and omitted columns other than `imported_on` are null."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from leadhouse.schema import parse_column_types
from leadhouse.sources.dataset import SOURCE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def december(day, hour=0, minute=0):
    return datetime(2022, 12, day, hour, minute)


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_arrow_table(name, rows):
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in parse_column_types(SOURCE_SCHEMAS[name]).items()
        }
    )
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(
        [{"imported_on": date(2022, 12, 1), **row} for row in rows], schema
    )


def make_source_df(spark, name, rows):
    return spark.createDataFrame(_make_arrow_table(name, rows), SOURCE_SCHEMAS[name])


def write_source(folder, **tables):
    """Write the source tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
            write_statistics=False,
        )
    return str(folder)
