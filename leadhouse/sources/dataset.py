"""The brokerage's source tables, stored in a single directory as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse import schema

# Defaults for the named queries: the warehouse's initial load date and the as-of date for reports.
GO_LIVE_DATE = date(2022, 12, 1)
REPORT_DATE = date(2023, 1, 1)

CSV_LINE_DDL = "file_name string, line_no bigint, line_text string"

SOURCE_SCHEMAS = {
    "raw_leads": schema.RAW_LEAD_DDL,
    "raw_sales": schema.RAW_SALE_DDL,
    "raw_customers": schema.RAW_CUSTOMER_DDL,
    "lead_corrections": schema.LEAD_CORRECTION_DDL,
    "sale_corrections": schema.SALE_CORRECTION_DDL,
    "lead_csv": CSV_LINE_DDL,
    "sale_csv": CSV_LINE_DDL,
    "agents": schema.DIM_USER.ddl,
    "compounds": schema.DIM_COMPOUND.ddl,
    "areas": schema.DIM_AREA.ddl,
    "developers": schema.DIM_DEVELOPER.ddl,
    "lead_types": schema.DIM_LEAD_TYPE.ddl,
    "property_types": schema.DIM_PROPERTY_TYPE.ddl,
}


def _table_property(table_name: str) -> property:
    return property(
        lambda dataset: dataset.read(table_name), doc=f"The rows of {table_name}."
    )


@dataclass(frozen=True)
class Dataset:
    """Reads source tables from a directory using their declared schemas.

    If `after` is set, the lead, sale and customer tables are filtered to rows imported after that date.
    """

    spark: SparkSession
    folder: str
    after: date | None = None

    leads = _table_property("raw_leads")
    sales = _table_property("raw_sales")
    customers = _table_property("raw_customers")
    lead_corrections = _table_property("lead_corrections")
    sale_corrections = _table_property("sale_corrections")
    lead_lines = _table_property("lead_csv")
    sale_lines = _table_property("sale_csv")
    agents = _table_property("agents")
    compounds = _table_property("compounds")
    areas = _table_property("areas")
    developers = _table_property("developers")
    lead_types = _table_property("lead_types")
    property_types = _table_property("property_types")

    def read(self, table_name: str) -> DataFrame:
        """Read a source table by name."""
        df = self.spark.read.schema(SOURCE_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
        return (
            filter_imported_after(df, self.after)
            if self.after and "imported_on" in df.columns
            else df
        )


def filter_imported_through(df: DataFrame, cutoff: date | None) -> DataFrame:
    """Return the rows imported on or before `cutoff`, or all rows if it is None."""
    return df if cutoff is None else df.where(F.col("imported_on") <= F.lit(cutoff))


def filter_imported_after(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows imported after `cutoff`."""
    return df.where(F.col("imported_on") > F.lit(cutoff))


def split_by_import_date(df: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split `df` by import date into one batch per cutoff (ascending, inclusive), plus the remaining rows."""
    remaining_dfs = [df, *(filter_imported_after(df, cutoff) for cutoff in cutoffs)]
    return [
        filter_imported_through(rest_df, cutoff)
        for rest_df, cutoff in zip(remaining_dfs, (*cutoffs, None))
    ]
