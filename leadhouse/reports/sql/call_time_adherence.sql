WITH ${leads},
${sales},
${call_times}
SELECT if(category LIKE 'NA%', 'NA', category) AS time_to_call,
    CASE
        WHEN date_of_last_contact IS NULL THEN 'not_contacted'
        WHEN category LIKE 'NA%' THEN 'no_wish'
        WHEN category = 'MORNING' AND hour(date_of_last_contact) > 11 THEN 'off_hours'
        WHEN category = 'EVENING' AND hour(date_of_last_contact) < 12 THEN 'off_hours'
        WHEN category = 'WORKING_HOURS' AND hour(date_of_last_contact) NOT BETWEEN 8 AND 17 THEN 'off_hours'
        ELSE 'as_wished' END AS timing,
    count(*) AS lead_count, count(*) FILTER (id IN (SELECT lead_id FROM sales)) AS converted
FROM leads
JOIN call_times ON wish IS NOT DISTINCT FROM best_time_to_call
GROUP BY 1, 2
