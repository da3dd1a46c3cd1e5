"""Load the dimension tables. All are SCD Type 1, keeping only the current state of each member."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse import schema
from leadhouse.functions.leads import UNKNOWN_ID, lead_type_or_default
from leadhouse.operators.constraints import required
from leadhouse.operators.merge import anti_join
from leadhouse.operators.shaping import complete_rows, literal_rows, union_all
from leadhouse.operators.versions import current_customers, current_leads, keep_first
from leadhouse.plans.quarantine import screen
from leadhouse.plans.setup import SOURCE_LOOKUP_TABLES, extend_calendar
from leadhouse.schema import TableSpec
from leadhouse.scratch import materialize
from leadhouse.session import run_in_parallel
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse

LOOKUP_DIMENSIONS = (
    schema.DIM_USER,
    schema.DIM_COMPOUND,
    schema.DIM_AREA,
    schema.DIM_DEVELOPER,
)
PLACEHOLDER_LABEL = "Unknown"

# Staging tables for the dimensions derived from labels on the fact rows.
LABEL_STAGING = {
    schema.DIM_LEAD_TYPE: schema.STG_LEAD_TYPE,
    schema.DIM_PROPERTY_TYPE: schema.STG_PROPERTY_TYPE,
}


def derive_labels(
    batch: DataFrame, dimension: TableSpec, record_id_col: str
) -> DataFrame:
    """Return one label per type id, taken from the lowest record id with a non-null label."""
    key_col, label_col = dimension.columns[:2]
    labelled = complete_rows(batch, key_col, label_col).select(
        key_col, record_id_col, label_col
    )
    return keep_first(labelled, [key_col], columns=[label_col])


def stage_labels(
    warehouse: Warehouse, dimension: TableSpec, batch: DataFrame, record_id_col: str
) -> int:
    """Overwrite the dimension's staging table with the batch's labels and return the row count."""
    return warehouse[LABEL_STAGING[dimension]].replace(
        derive_labels(batch, dimension, record_id_col)
    )


def publish_labels(warehouse: Warehouse, dimension: TableSpec) -> None:
    """Upsert the staged labels, preserving manually maintained columns such as descriptions."""
    warehouse[dimension].upsert(warehouse[LABEL_STAGING[dimension]].read())


def load_lead_types(warehouse: Warehouse, leads: DataFrame) -> None:
    """Upsert lead type labels from a batch of source rows, using the latest version of each lead."""
    if not leads.isEmpty():
        latest = current_leads(leads, "lead_type_id", "lead_type").withColumn(
            "lead_type_id", lead_type_or_default()
        )
        stage_labels(warehouse, schema.DIM_LEAD_TYPE, latest, "lead_id")
        publish_labels(warehouse, schema.DIM_LEAD_TYPE)


def load_property_types(warehouse: Warehouse, sales: DataFrame) -> None:
    """Upsert property type labels from a batch of source rows, using all versions of each sale."""
    if not sales.isEmpty():
        stage_labels(warehouse, schema.DIM_PROPERTY_TYPE, sales, "id")
        publish_labels(warehouse, schema.DIM_PROPERTY_TYPE)


def placeholder_table_spec(dimension: TableSpec) -> TableSpec:
    """Return the spec of the audit table that tracks placeholders for late-arriving dimension members."""
    return TableSpec(
        "audit",
        f"{dimension.name}_placeholders",
        f"{dimension.key[0]} bigint",
        dimension.key,
    )


def member_staging_spec(dimension: TableSpec) -> TableSpec:
    """Return the spec of the staging table for a dimension's members."""
    return TableSpec(
        "staging",
        f"{dimension.name}_batch",
        f"{dimension.ddl}, placeholder boolean",
        dimension.key,
    )


def load_members(
    warehouse: Warehouse,
    dimension: TableSpec,
    members: DataFrame,
    required_members: DataFrame,
) -> None:
    """Upsert `members`, and insert placeholders for any `required_members` whose key is still missing.

    A real member replaces a placeholder, never the reverse. The placeholder audit table is written first,
    so retrying an interrupted load gives the same result.
    """
    table = warehouse[dimension]
    audit_table = warehouse[placeholder_table_spec(dimension)]
    key = dimension.key
    candidates = union_all(
        [
            members.withColumn("placeholder", F.lit(False)),
            anti_join(required_members, table.read(), key).withColumn(
                "placeholder", F.lit(True)
            ),
        ]
    )
    staging = warehouse[member_staging_spec(dimension)]
    staging.replace(keep_first(candidates, key, ["placeholder"]))
    batch = staging.read()
    unchanged_placeholders = anti_join(audit_table.read(), batch, key)
    audit_table.replace(
        unchanged_placeholders.unionByName(batch.where("placeholder").select(*key))
    )
    table.upsert(batch.drop("placeholder"))


def read_members(warehouse: Warehouse, dimension: TableSpec) -> DataFrame:
    """Read the dimension with an added `placeholder` flag."""
    placeholders = (
        warehouse[placeholder_table_spec(dimension)]
        .read()
        .withColumn("placeholder", F.lit(True))
    )
    return (
        warehouse[dimension]
        .read()
        .join(placeholders, list(dimension.key), "left")
        .fillna({"placeholder": False})
    )


def load_customers(
    warehouse: Warehouse, customers: DataFrame, leads: DataFrame, batch: str
) -> None:
    """Load a batch of the customer export, adding placeholders for missing customers referenced by `leads`."""
    valid_rows = screen(
        customers,
        [required("customer_id")],
        warehouse[schema.REJECTED_CUSTOMERS],
        batch,
        reread=True,
    )
    referenced_customers = complete_rows(leads.select("customer_id")).distinct()
    load_members(
        warehouse,
        schema.DIM_CUSTOMER,
        current_customers(valid_rows),
        referenced_customers,
    )


def _referenced_ids(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    available_cols = [name for name in id_cols if name in df.columns]
    return df.unpivot([], available_cols, "id_column", "id")


def load_lookups(warehouse: Warehouse, source: Dataset) -> None:
    """Load the manually maintained lookup tables, with placeholders for the unknown member and missing ids.

    An id is required if a lead, sale or compound references it in a column named after the dimension's key.
    """
    spark = warehouse.spark
    referencing_dfs = (source.leads, source.sales, source.compounds)
    id_cols = [dimension.key[0] for dimension in LOOKUP_DIMENSIONS]
    unknown_ids = literal_rows(
        spark, [(name, UNKNOWN_ID) for name in id_cols], "id_column string, id bigint"
    )
    references = union_all(
        [unknown_ids, *(_referenced_ids(df, id_cols) for df in referencing_dfs)]
    )
    required_ids = materialize(complete_rows(references).distinct())

    def load_dimension(dimension: TableSpec) -> None:
        key_col, label_col = dimension.columns[:2]
        ids = required_ids.where(F.col("id_column") == key_col)
        required_members = ids.select(
            F.col("id").alias(key_col), F.lit(PLACEHOLDER_LABEL).alias(label_col)
        )
        load_members(
            warehouse,
            dimension,
            source.read(SOURCE_LOOKUP_TABLES[dimension]),
            required_members,
        )

    run_in_parallel(
        spark, *(partial(load_dimension, dimension) for dimension in LOOKUP_DIMENSIONS)
    )


def load_supporting_dimensions(
    warehouse: Warehouse, source: Dataset, batch: str
) -> None:
    """Load the six dimensions not derived by the daily load, so that the facts' foreign keys resolve."""
    run_in_parallel(
        warehouse.spark,
        partial(load_lookups, warehouse, source),
        partial(load_customers, warehouse, source.customers, source.leads, batch),
        partial(extend_calendar, warehouse, source.sales),
    )
