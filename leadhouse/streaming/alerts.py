"""Alerts for leads that were not contacted within the response SLA.

The watermark is the latest import date seen, not wall-clock time, so a replay raises the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.dates import timestamp_ntz_literal
from leadhouse.operators.merge import semi_join, upsert
from leadhouse.operators.shaping import complete_rows, literal_rows
from leadhouse.schema import TableSpec, by_id_range
from leadhouse.scratch import materialize_with_count
from leadhouse.sources.warehouse import Warehouse
from leadhouse.streaming.changes import write_changes
from leadhouse.streaming.jobs import StreamJob

RESPONSE_SLA = "INTERVAL 48 HOURS"

_DEADLINE_DDL = "lead_id bigint, due_at timestamp_ntz, first_contact timestamp_ntz"
_KEY = ("lead_id",)

# One row per change to a lead's deadline or first contact. The earliest value of each applies.
DEADLINES = TableSpec(
    "staging", "contact_deadlines", _DEADLINE_DDL, slicing=by_id_range("lead_id")
)
# The few deadlines the watermark has not passed, tracked so they fire even if the lead gets no further rows.
PENDING_DEADLINES = TableSpec("staging", "pending_deadlines", _DEADLINE_DDL, _KEY)
ALERT_WATERMARK = TableSpec("staging", "alert_clock", "imported_on date")
UNCONTACTED_ALERTS = TableSpec(
    "warehouse",
    "uncontacted_alerts",
    f"{_DEADLINE_DDL}, alert_state string",
    _KEY,
    slicing=by_id_range("lead_id"),
)


def _extract_deadlines(leads: DataFrame) -> DataFrame:
    return complete_rows(leads, "id").selectExpr(
        "id AS lead_id",
        f"created_at + {RESPONSE_SLA} AS due_at",
        "date_of_last_contact AS first_contact",
        "imported_on",
    )


def _get_earliest_deadlines(deadlines: DataFrame) -> DataFrame:
    return deadlines.groupBy(*_KEY).agg(
        F.min("due_at").alias("due_at"), F.min("first_contact").alias("first_contact")
    )


def _update_alerts(warehouse: Warehouse, arrived: DataFrame, batch: str) -> None:
    """Re-evaluate changed and pending leads, and insert, update or delete their alerts."""
    deadlines = warehouse[DEADLINES]
    pending = warehouse[PENDING_DEADLINES]
    alerts = warehouse[UNCONTACTED_ALERTS]
    import_dates = arrived.selectExpr("imported_on", "NULL AS known").union(
        warehouse[ALERT_WATERMARK].read().selectExpr("*", "*")
    )
    watermark, previous_watermark = import_dates.agg(
        F.max("imported_on"), F.max("known")
    ).first()
    if watermark is None:
        return
    existing = semi_join(
        deadlines.read_near(arrived), arrived.select(*_KEY).distinct(), _KEY
    )
    diff = _get_earliest_deadlines(
        existing.unionByName(arrived.drop("imported_on"))
    ).subtract(_get_earliest_deadlines(existing))
    changed, change_count = materialize_with_count(diff)
    if watermark == previous_watermark and not change_count:
        return

    candidates = upsert(pending.read(), changed, _KEY)
    is_overdue = F.col("due_at") < timestamp_ntz_literal(watermark)
    state = F.expr(
        "CASE WHEN first_contact IS NULL THEN 'waiting' WHEN first_contact > due_at THEN 'reached_late' END"
    )
    active_alerts = complete_rows(
        candidates.where(is_overdue).withColumn("alert_state", state), "alert_state"
    )
    # Write order matters: a batch retried after a crash must still detect any changes not yet applied.
    write_changes(
        alerts, semi_join(alerts.read_near(candidates), candidates, _KEY), active_alerts
    )
    pending.replace(candidates.where(~is_overdue))
    if change_count:
        deadlines.append(changed)
    if watermark != previous_watermark:
        warehouse[ALERT_WATERMARK].replace(
            literal_rows(warehouse.spark, [(watermark,)], ALERT_WATERMARK.ddl)
        )


ALERTS_JOB = StreamJob("uncontacted-alerts", _update_alerts, _extract_deadlines)
