"""Build a change feed by comparing two snapshots of the lead source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from leadhouse.operators.joins import prefilter
from leadhouse.operators.versions import latest_lead_rows, window_sql
from leadhouse.sources.dataset import filter_imported_after, split_by_import_date


def lead_changes(leads_df: DataFrame, since: date) -> DataFrame:
    """Return the leads inserted or updated relative to the source snapshot at the end of `since`.

    `changed_columns` lists the columns that differ. Redelivered rows and late-arriving older versions
    do not count as changes.
    """
    existing_df, incoming_df = split_by_import_date(leads_df, since)
    baseline_df = latest_lead_rows(
        prefilter(existing_df, "id", incoming_df.select("id"))
    )
    latest_incoming_df = latest_lead_rows(incoming_df)
    compared_columns = [name for name in leads_df.columns if name != "imported_on"]
    # At most two rows per lead remain: its baseline version and its latest incoming version.
    candidates_df = baseline_df.join(
        incoming_df.select("id").distinct(), "id", "left_semi"
    ).unionByName(latest_incoming_df)
    latest_first_window = window_sql(
        ["id"], ["updated_at DESC NULLS LAST"], leads_df.columns
    )
    ranked_df = candidates_df.selectExpr(
        "*",
        f"row_number() OVER {latest_first_window} AS place",
        f"lead(struct({', '.join(compared_columns)})) OVER {latest_first_window} AS old",
    )
    diff_sql = ", ".join(
        f"if({name} <=> old.{name}, NULL, '{name}')" for name in compared_columns
    )
    return (
        filter_imported_after(ranked_df.where("place = 1"), since)
        .selectExpr(
            "id AS lead_id",
            "if(old IS NULL, 'insert', 'update') AS change_type",
            f"if(old IS NULL, NULL, concat_ws(',', {diff_sql})) AS changed_columns",
            "old.status_name AS old_status",
            "status_name AS new_status",
        )
        .where("changed_columns IS DISTINCT FROM ''")
    )
