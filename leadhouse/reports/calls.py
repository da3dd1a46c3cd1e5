"""Call centre reports: call queues, lead arrival times and contact preference compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.call_time import (
    UNKNOWN,
    PREFERRED_HOURS,
    call_time_category,
    parse_call_preference,
    has_unknown_wording,
)
from leadhouse.functions.dates import WEEKDAYS, day_of_week
from leadhouse.functions.leads import id_or_unknown, is_open, is_set
from leadhouse.functions.text import phrase
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.ordered import OrderedGroups, row_number
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.versions import current_leads, keep_first
from leadhouse.reports.funnel import leads_with_sales


def call_list(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Build per-agent call queues from each customer's latest open, unmerged lead with no sales.

    Queues are ordered by last contact, oldest first. Customers with `do_not_call` set on any lead are excluded.
    """
    call_cols = ["user_id", "date_of_last_contact", "best_time_to_call"]
    lead_sales = leads_with_sales(
        leads,
        sales,
        "customer_id",
        "merged",
        "do_not_call",
        "status_name",
        "created_at",
        *call_cols,
    )
    is_opted_out = is_set("do_not_call")
    is_callable = is_open() & ~is_set("merged") & (F.col("sale_count") == 0)
    # Opt-outs sort first, so deduplication drops all of that customer's other leads.
    deduplicated = keep_first(
        complete_rows(lead_sales, "customer_id").where(is_opted_out | is_callable),
        ["customer_id"],
        ["do_not_call IS TRUE DESC", "created_at DESC NULLS LAST", "lead_id DESC"],
    )
    calls = deduplicated.where(~is_opted_out).select(
        "customer_id",
        "lead_id",
        id_or_unknown("user_id"),
        "date_of_last_contact",
        call_time_category("best_time_to_call").alias("time_to_call"),
    )
    queues = OrderedGroups.of(calls, ["user_id"], ["date_of_last_contact", "lead_id"])
    return queues.with_scans(queue_no=row_number()).rows.withColumn(
        "queue_no", F.col("queue_no").cast("int")
    )


def call_time_adherence(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Count leads and conversions by preferred call time and whether the last contact fell within it."""
    preference = F.col("time_to_call")
    contact_hour = F.hour("date_of_last_contact")
    in_preferred_hours = F.coalesce(
        *[
            F.when(preference == name, contact_hour.between(*hours))
            for name, hours in PREFERRED_HOURS.items()
        ]
    )
    timing = (
        F.when(contact_hour.isNull(), "not_contacted")
        .when(preference == UNKNOWN, "no_wish")
        .when(in_preferred_hours, "as_wished")
        .otherwise("off_hours")
    )
    return (
        leads_with_sales(leads, sales, "best_time_to_call", "date_of_last_contact")
        .withColumn(
            "time_to_call",
            F.coalesce(parse_call_preference("best_time_to_call"), F.lit(UNKNOWN)),
        )
        .groupBy("time_to_call", timing.alias("timing"))
        .agg(
            F.count("*").alias("lead_count"),
            F.count_if(F.col("sale_count") > 0).alias("converted"),
        )
    )


def phrase_counts(leads: DataFrame) -> DataFrame:
    """Count distinct leads per normalised call-time `phrase`, across all lead versions."""
    return (
        complete_rows(leads, "id", "best_time_to_call")
        .groupBy(phrase("best_time_to_call").alias("phrase"))
        .agg(F.count_distinct("id").alias("lead_count"))
    )


def unclassified_phrases(leads: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` phrases with no known keyword, ranked by lead count, to guide new parsing rules."""
    top_phrases = (
        phrase_counts(leads)
        .where(has_unknown_wording(F.col("phrase")))
        .orderBy(F.desc("lead_count"), "phrase")
        .limit(top_n)
    )
    entry = F.struct((-F.col("lead_count")).alias("order"), "phrase", "lead_count")
    ranked = top_phrases.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return ranked.select(F.posexplode("entries")).selectExpr(
        "pos + 1 AS place", "col.phrase", "col.lead_count"
    )


def arrival_heatmap(leads: DataFrame) -> DataFrame:
    """Count new leads per contact method, with one row per hour of the day and one column per weekday."""
    dated_leads = complete_rows(
        current_leads(leads, "method_of_contact", "created_at"), "created_at"
    )
    hour_of_week = day_of_week("created_at") * 24 + F.hour("created_at")
    counts_by_method = (
        dated_leads.groupBy("method_of_contact", hour_of_week.alias("hour_of_week"))
        .count()
        .groupBy("method_of_contact")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_of_week", "count"))).alias(
                "week"
            )
        )
    )
    weekday_cols = [
        F.coalesce(
            F.try_element_at("week", F.col("hour_of_day") + 24 * day), F.lit(0)
        ).alias(name)
        for day, name in enumerate(WEEKDAYS)
    ]
    hourly = counts_by_method.withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    return hourly.select("method_of_contact", "hour_of_day", *weekday_cols)


def do_not_call_breaches(leads: DataFrame) -> DataFrame:
    """Summarise, per customer, the contacts made on any lead after their first do-not-call request."""
    lead_versions = complete_rows(leads, "id", "customer_id")
    opt_outs = (
        lead_versions.where("do_not_call")
        .groupBy("customer_id")
        .agg(F.min(F.coalesce("updated_at", "created_at")).alias("opted_out_at"))
    )
    contacts = complete_rows(
        lead_versions.select("customer_id", "id", "date_of_last_contact")
    )
    return (
        lookup_join(contacts, opt_outs, "customer_id", how="inner")
        .where("date_of_last_contact > opted_out_at")
        .distinct()
        .groupBy("customer_id", "opted_out_at")
        .agg(
            F.count("*").alias("breaches"),
            F.count_distinct("id").alias("lead_count"),
            F.min("date_of_last_contact").alias("first_breach"),
            F.max("date_of_last_contact").alias("last_breach"),
        )
    )
