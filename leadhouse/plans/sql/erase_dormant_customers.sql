WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE 'infinity')),
${lead_loads},
${stored_leads},
${call_times},
${customers},
activity AS (
    SELECT customer_id, bool_or(active) IS NOT TRUE AS dormant
    FROM (
        SELECT customer_id, imported_on >= '2022-01-01' AS active FROM raw_customers
        UNION ALL
        SELECT customer_id, imported_on >= '2022-01-01' OR id IN (SELECT lead_id FROM raw_sales) FROM raw_leads
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
enquiries AS (
    SELECT customer_id, count(*) AS leads, count(*) FILTER (starts_with(category, 'NA - ')) AS typed
    FROM stored_leads
    JOIN call_times ON wish IS NOT DISTINCT FROM best_time_to_call
    GROUP BY customer_id
)
SELECT customer_id, if(dormant, NULL, name) AS name, if(dormant, NULL, address) AS address,
    if(dormant, NULL, phone_number) AS phone_number, customer_type, dormant, coalesce(leads, 0) AS lead_count,
    if(dormant, coalesce(typed, 0), 0) AS scrubbed_leads
FROM activity
LEFT JOIN customers USING (customer_id)
LEFT JOIN enquiries USING (customer_id)
