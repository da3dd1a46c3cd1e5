"""Schemas and keys for the source and warehouse tables.

The warehouse is a snowflake schema with two fact tables and eight dimensions. IDs are 64-bit integers,
monetary amounts are 32-bit integers, and timestamps have no time zone.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field


def parse_column_types(ddl: str) -> dict[str, str]:
    """Parse flat DDL such as "id bigint, years decimal(4,1)" into an ordered mapping of column name to type."""
    return dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl))


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and partitioning.

    `slicing` is the SQL expression that computes each row's partition (slice). An update rewrites only the
    affected partitions. `foreign_keys` maps a column to the table it references.
    """

    namespace: str
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)
    slicing: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(parse_column_types(self.ddl))


def by_id_range(column: str) -> str:
    """Build an ID range partition expression that separates recent, frequently updated IDs from older ones.

    Ranges start at 2**`id_slice_bits` IDs (a warehouse setting) and widen to keep 64 ranges per doubling
    of the ID. By default this gives at most 2,624 partitions, regardless of the ID distribution.
    """
    shift_bits = f"greatest({{id_slice_bits}}, length(bin({column})) - 7)"
    return (
        f"CAST(shiftleft(shiftright({column}, {shift_bits}), {shift_bits}) AS string)"
    )


def by_month(column: str) -> str:
    """Build a partition expression for the calendar month of a date or timestamp column."""
    return (
        f"coalesce(CAST(trunc(CAST({column} AS date), 'month') AS string), 'undated')"
    )


LEAD_RECORD = """
    id bigint, user_id bigint, customer_id bigint, compound_id bigint, developer_id bigint, area_id bigint,
    lead_type_id bigint, lead_type string, budget double, buyer boolean, seller boolean, commercial boolean,
    merged boolean, do_not_call boolean, meeting_flag bigint, lead_source string, campaign string,
    method_of_contact string, status_name string, best_time_to_call string, location string,
    created_at timestamp_ntz, updated_at timestamp_ntz, date_of_last_request timestamp_ntz,
    date_of_last_contact timestamp_ntz"""
SALE_RECORD_DDL = """
    id bigint, lead_id bigint, date_of_reservation timestamp_ntz, date_of_contraction timestamp_ntz,
    property_type_id bigint, unit_location string, unit_value double, expected_value double,
    actual_value double, years_of_payment double, sale_category string, property_type string,
    area_id bigint, compound_id bigint"""
CUSTOMER_RECORD_DDL = "customer_id bigint, name string, address string, phone_number string, customer_type string"

# Source tables receive a full row for every change to a record, tagged with its import date.
RAW_LEAD_DDL = f"{LEAD_RECORD}, imported_on date"
RAW_SALE_DDL = f"{SALE_RECORD_DDL}, imported_on date"
RAW_CUSTOMER_DDL = f"{CUSTOMER_RECORD_DDL}, imported_on date"

# A correction matches rejected source rows on three columns and supplies replacement values.
LEAD_CORRECTION_DDL = """
    correction_id bigint, id bigint, updated_at timestamp_ntz, imported_on date, new_id bigint, new_budget double"""
SALE_CORRECTION_DDL = """
    correction_id bigint, id bigint, date_of_reservation timestamp_ntz, imported_on date, new_id bigint,
    new_lead_id bigint, new_property_type_id bigint, new_unit_value double, new_expected_value double,
    new_actual_value double, new_years_of_payment double"""

SOURCE_LEADS = TableSpec("source", "leads", RAW_LEAD_DDL)
SOURCE_SALES = TableSpec("source", "sales", RAW_SALE_DDL)

DIM_USER = TableSpec(
    "warehouse",
    "dim_user",
    "user_id bigint, name string, department string",
    ("user_id",),
)
DIM_CUSTOMER = TableSpec(
    "warehouse",
    "dim_customer",
    CUSTOMER_RECORD_DDL,
    ("customer_id",),
    slicing=by_id_range("customer_id"),
)
DIM_DEVELOPER = TableSpec(
    "warehouse", "dim_developer", "developer_id bigint, name string", ("developer_id",)
)
DIM_AREA = TableSpec(
    "warehouse",
    "dim_area",
    "area_id bigint, location string, region string",
    ("area_id",),
)
DIM_COMPOUND = TableSpec(
    "warehouse",
    "dim_compound",
    "compound_id bigint, name string, area_id bigint, developer_id bigint",
    key=("compound_id",),
    foreign_keys={"area_id": DIM_AREA, "developer_id": DIM_DEVELOPER},
)
DIM_PROPERTY_TYPE = TableSpec(
    "warehouse",
    "dim_property_type",
    "property_type_id bigint, property_type string",
    ("property_type_id",),
)
DIM_LEAD_TYPE = TableSpec(
    "warehouse",
    "dim_lead_type",
    "lead_type_id bigint, lead_type string, description string",
    key=("lead_type_id",),
)
DIM_DATE = TableSpec(
    "warehouse",
    "dim_date",
    "date_id int, full_date date, day int, month int, year int, quarter int, day_of_week int",
    key=("date_id",),
)
FCT_LEADS = TableSpec(
    "warehouse",
    "fct_leads",
    """lead_id bigint, customer_id bigint, user_id bigint, compound_id bigint, lead_type_id bigint,
    budget int, is_buyer boolean, is_seller boolean, is_commercial boolean, is_merged boolean,
    do_not_call boolean, meeting_flag bigint, lead_source string, campaign string, method_of_contact string,
    status_name string, time_to_call string, created_at timestamp_ntz, updated_at timestamp_ntz,
    date_of_last_request timestamp_ntz, date_of_last_contact timestamp_ntz""",
    key=("lead_id",),
    foreign_keys={
        "customer_id": DIM_CUSTOMER,
        "user_id": DIM_USER,
        "compound_id": DIM_COMPOUND,
        "lead_type_id": DIM_LEAD_TYPE,
    },
    slicing=by_id_range("lead_id"),
)
FCT_SALES = TableSpec(
    "warehouse",
    "fct_sales",
    """sale_id bigint, lead_id bigint, date_of_reservation_id int, date_of_contraction_id int,
    property_type_id bigint, compound_id bigint, unit_value int, expected_value int, actual_value int,
    years_of_payment decimal(4,1), sale_category string""",
    key=("sale_id",),
    required=("lead_id",),
    foreign_keys={
        "lead_id": FCT_LEADS,
        "date_of_reservation_id": DIM_DATE,
        "date_of_contraction_id": DIM_DATE,
        "property_type_id": DIM_PROPERTY_TYPE,
        "compound_id": DIM_COMPOUND,
    },
    slicing=by_id_range("sale_id"),
)

# In dependency order: each table comes after the tables it references.
WAREHOUSE_TABLES = (
    DIM_USER,
    DIM_CUSTOMER,
    DIM_DEVELOPER,
    DIM_AREA,
    DIM_COMPOUND,
    DIM_PROPERTY_TYPE,
    DIM_LEAD_TYPE,
    DIM_DATE,
    FCT_LEADS,
    FCT_SALES,
)

STG_LEADS = TableSpec(
    "staging", "stg_leads", f"{FCT_LEADS.ddl}, lead_type string", FCT_LEADS.key
)
STG_SALES = TableSpec("staging", "stg_sales", FCT_SALES.ddl, FCT_SALES.key)
STG_LEAD_TYPE = TableSpec(
    "staging",
    "stg_lead_type",
    "lead_type_id bigint, lead_type string",
    DIM_LEAD_TYPE.key,
)
STG_PROPERTY_TYPE = TableSpec(
    "staging", "stg_property_type", DIM_PROPERTY_TYPE.ddl, DIM_PROPERTY_TYPE.key
)

REJECTED_LEADS = TableSpec(
    "audit", "rejected_leads", f"batch string, reason string, {RAW_LEAD_DDL}"
)
REJECTED_SALES = TableSpec(
    "audit", "rejected_sales", f"batch string, reason string, {RAW_SALE_DDL}"
)
REJECTED_CUSTOMERS = TableSpec(
    "audit", "rejected_customers", f"batch string, reason string, {RAW_CUSTOMER_DDL}"
)

_MALFORMED_LINE_DDL = (
    "batch string, reason string, file_name string, rejected_line string"
)
MALFORMED_LEAD_LINES = TableSpec("audit", "malformed_lead_lines", _MALFORMED_LINE_DDL)
MALFORMED_SALE_LINES = TableSpec("audit", "malformed_sale_lines", _MALFORMED_LINE_DDL)
