WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01')),
${lead_loads}
SELECT raw_leads.* EXCLUDE (imported_on) RENAME (
    id AS lead_id, buyer AS is_buyer, seller AS is_seller, commercial AS is_commercial, merged AS is_merged,
    best_time_to_call AS time_to_call
)
FROM raw_leads
JOIN lead_marks ON updated_at > updated_mark OR created_at > created_mark
WHERE run_no = 1
