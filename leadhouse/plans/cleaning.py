"""Validation rules, null defaults and type casts for transforming source rows into facts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.call_time import call_time_category
from leadhouse.functions.dates import date_key
from leadhouse.functions.leads import DEFAULT_LEAD_TYPE, UNKNOWN_ID
from leadhouse.operators.constraints import required, within
from leadhouse.operators.shaping import conform_to_schema
from leadhouse.plans.extract import project_leads, project_sales
from leadhouse.schema import FCT_SALES

SALE_AMOUNTS = ("unit_value", "expected_value", "actual_value")

# Default values for nulls. A null customer id stays null.
LEAD_DEFAULTS = {
    **dict.fromkeys(("user_id", "compound_id", "developer_id", "area_id"), UNKNOWN_ID),
    **dict.fromkeys(
        ("is_buyer", "is_seller", "is_commercial", "is_merged", "do_not_call"), False
    ),
    "lead_type_id": DEFAULT_LEAD_TYPE,
    "budget": 0,
    "meeting_flag": 0,
}
SALE_DEFAULTS = {
    **dict.fromkeys(("compound_id", "area_id"), UNKNOWN_ID),
    **dict.fromkeys((*SALE_AMOUNTS, "years_of_payment"), 0),
}

# Exclusive bounds for doubles that can be cast to int, bigint or decimal(4,1) without overflow.
INT32_BOUNDS = (-(2.0**31) - 1, 2.0**31)
INT64_BOUNDS = (math.nextafter(-(2.0**63), -math.inf), 2.0**63)
PAYMENT_YEARS_BOUNDS = (-999.95, 999.95)

# Validation rules a source row must pass before cleaning.
LEAD_CLEANING_RULES = (required("id"), within("budget", *INT64_BOUNDS))
SALE_CLEANING_RULES = (
    required("property_type_id"),
    *(within(name, *INT64_BOUNDS) for name in SALE_AMOUNTS),
)

# Stricter rules a source row must pass to be loaded into a fact table.
LEAD_RULES = (required("id"), within("budget", *INT32_BOUNDS))
SALE_RULES = (
    required("id"),
    required("lead_id"),
    required("property_type_id"),
    *(within(name, *INT32_BOUNDS) for name in SALE_AMOUNTS),
    within("years_of_payment", *PAYMENT_YEARS_BOUNDS),
)


def _fill_null_strings(df: DataFrame, null_text: str | None) -> DataFrame:
    return df if null_text is None else df.fillna(null_text)


def clean_leads(leads: DataFrame, null_text: str | None = None) -> DataFrame:
    """Fill defaults, cast the budget to bigint and categorize the call time for validated leads.

    Null strings are replaced with `null_text` if provided, and otherwise stay null.
    """
    filled = project_leads(leads).fillna(LEAD_DEFAULTS)
    typed = filled.withColumns(
        {
            "budget": F.col("budget").cast("bigint"),
            "time_to_call": call_time_category("time_to_call"),
        }
    )
    return _fill_null_strings(typed, null_text)


def clean_sales(sales: DataFrame, null_text: str | None = None) -> DataFrame:
    """Fill defaults and cast amounts to bigint for validated sales. See `clean_leads` for `null_text`."""
    filled = project_sales(sales).fillna(SALE_DEFAULTS)
    typed = filled.withColumns(
        {name: F.col(name).cast("bigint") for name in SALE_AMOUNTS}
    )
    return _fill_null_strings(typed, null_text)


def to_sale_facts(cleaned_sales: DataFrame) -> DataFrame:
    """Conform cleaned sales to the fact table schema, converting both dates to date dimension keys."""
    date_keys = {
        f"{name}_id": date_key(name)
        for name in ("date_of_reservation", "date_of_contraction")
    }
    return conform_to_schema(cleaned_sales.withColumns(date_keys), FCT_SALES.ddl)
