WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01'), (2, 'infinity')),
${lead_loads},
${call_times}
SELECT id AS lead_id, customer_id, coalesce(user_id, 0) AS user_id, coalesce(compound_id, 0) AS compound_id,
    coalesce(lead_type_id, 1) AS lead_type_id, coalesce(TRY_CAST(trunc(budget) AS INTEGER), 0) AS budget,
    buyer IS TRUE AS is_buyer, seller IS TRUE AS is_seller, commercial IS TRUE AS is_commercial,
    merged IS TRUE AS is_merged, do_not_call IS TRUE AS do_not_call, coalesce(meeting_flag, 0) AS meeting_flag,
    lead_source, campaign, method_of_contact, status_name, category AS time_to_call, created_at, updated_at,
    date_of_last_request, date_of_last_contact
FROM lead_rows
JOIN call_times ON wish IS NOT DISTINCT FROM best_time_to_call
WHERE row_no IN (SELECT row_no FROM lead_facts WHERE run_no = 2)
