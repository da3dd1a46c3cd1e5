stored_leads AS (
    -- The source rows behind the lead facts after each run of lead_loads.
    SELECT run_no, lead_rows.*, coalesce(TRY_CAST(trunc(budget) AS INTEGER), 0) AS amount
    FROM lead_facts
    JOIN lead_rows ON lead_rows.row_no = lead_facts.row_no
)
