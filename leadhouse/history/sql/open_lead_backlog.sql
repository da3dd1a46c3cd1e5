WITH ${timeline},
states AS (
    SELECT user_id, status_name, greatest(changed_at::DATE, DATE '2021-01-01') AS first_day,
        least(lead(changed_at::DATE) OVER (PARTITION BY id ORDER BY changed_at), DATE '2023-01-01') AS end_day
    FROM timeline
),
open_days AS (
    SELECT unnest(range(first_day, end_day, INTERVAL 1 DAY))::DATE AS snapshot_date, department, status_name
    FROM states
    LEFT JOIN agents USING (user_id)
    WHERE (status_name IN ('Won', 'Lost')) IS NOT TRUE
)
SELECT *, count(*) AS open_leads FROM open_days GROUP BY ALL
