WITH enquiries AS (
    SELECT customer_id, id, created_at,
        (created_at <= lag(created_at) OVER in_order + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT customer_id, id, created_at FROM raw_leads)
    WHERE customer_id IS NOT NULL AND id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at, id)
)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(DISTINCT id) AS lead_count
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY customer_id, created_at) AS session_no FROM enquiries)
GROUP BY customer_id, session_no
