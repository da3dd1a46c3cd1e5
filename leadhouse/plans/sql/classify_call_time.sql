WITH ${call_times}
SELECT id AS lead_id, best_time_to_call, category AS time_to_call
FROM raw_leads
JOIN call_times ON wish IS NOT DISTINCT FROM best_time_to_call
