"""Sessionize customer enquiries so that a single call can follow up on a whole session."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.operators.joins import lookup_join
from leadhouse.operators.ordered import OrderedGroups, forward_fill, lag_row
from leadhouse.operators.shaping import complete_rows
from leadhouse.schema import TableSpec, by_month
from leadhouse.scratch import materialize, materialize_with_metrics
from leadhouse.sources.tables import Table
from leadhouse.sources.warehouse import Warehouse
from leadhouse.streaming.changes import process_new_events, write_changes
from leadhouse.streaming.jobs import StreamJob

SESSION_GAP = "INTERVAL 30 MINUTES"

CUSTOMER_ENQUIRIES = TableSpec(
    "staging",
    "customer_enquiries",
    "customer_id bigint, id bigint, created_at timestamp_ntz",
    key=("customer_id", "id", "created_at"),
    slicing=by_month("created_at"),
)
CUSTOMER_SESSIONS = TableSpec(
    "warehouse",
    "customer_sessions",
    "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, lead_count bigint",
    key=("customer_id", "session_start"),
    slicing=by_month("session_end"),
)


def sessionize(enquiries: DataFrame) -> DataFrame:
    """Group distinct enquiries into sessions. Unlike `session_window`, this spreads a hot key across many tasks."""
    start_marker = F.expr(
        f"if(created_at <= before.created_at + {SESSION_GAP}, NULL, created_at)"
    )
    return (
        OrderedGroups.of(enquiries, ["customer_id"], ["created_at", "id"])
        .with_scans(before=lag_row("created_at"))
        .with_scans(session_start=forward_fill(start_marker))
        .rows.groupBy("customer_id", "session_start")
        .agg(
            F.max("created_at").alias("session_end"),
            F.count_distinct("id").alias("lead_count"),
        )
    )


def _extract_enquiries(leads: DataFrame) -> DataFrame:
    return complete_rows(leads.select(CUSTOMER_ENQUIRIES.columns))


def _list_month_partitions(
    table: Table, start: datetime, end: datetime = datetime.max
) -> set[str]:
    """Return the table's existing partitions from the month of `start` to the month of `end`, inclusive."""
    return {
        month
        for month in table.slices()
        if start.isoformat()[:7] <= month[:7] <= end.isoformat()[:7]
    }


def _get_recompute_range(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.min("redo_from").alias("redo_from"), F.max("redo_to").alias("redo_to")
    )


def _recompute_sessions(warehouse: Warehouse, fresh: DataFrame) -> None:
    """Recompute each customer's sessions over the time range that their new enquiries can affect."""
    enquiries = warehouse[CUSTOMER_ENQUIRIES]
    sessions = warehouse[CUSTOMER_SESSIONS]
    event_ranges = _get_recompute_range(
        fresh.selectExpr(
            "customer_id", "created_at AS redo_from", "created_at AS redo_to"
        )
    )
    existing = sessions.read(
        _list_month_partitions(
            sessions, fresh.selectExpr(f"min(created_at) - {SESSION_GAP}").first()[0]
        )
    )
    reopened = materialize(
        lookup_join(existing, event_ranges, "customer_id", how="inner").where(
            f"session_end >= redo_from - {SESSION_GAP} AND session_start <= redo_to + {SESSION_GAP}"
        )
    )
    recompute_ranges, (start, end) = materialize_with_metrics(
        _get_recompute_range(
            event_ranges.union(
                reopened.select("customer_id", "session_start", "session_end")
            )
        ),
        "string(min(redo_from))",
        "string(max(redo_to))",
    )
    history = enquiries.read(
        _list_month_partitions(
            enquiries, datetime.fromisoformat(start), datetime.fromisoformat(end)
        )
    )
    affected = lookup_join(history, recompute_ranges, "customer_id", how="inner").where(
        "created_at BETWEEN redo_from AND redo_to"
    )
    write_changes(
        sessions, reopened, sessionize(affected.select(fresh.columns).union(fresh))
    )


def _update_sessions(warehouse: Warehouse, arrived: DataFrame, batch: str) -> None:
    process_new_events(
        warehouse[CUSTOMER_ENQUIRIES], arrived, partial(_recompute_sessions, warehouse)
    )


# Persists all sessions, including open ones. A late-arriving enquiry may merge two sessions.
SESSIONS_JOB = StreamJob("customer-sessions", _update_sessions, _extract_enquiries)
