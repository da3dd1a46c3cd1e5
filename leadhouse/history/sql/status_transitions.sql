WITH ${timeline},
stays AS (
    SELECT *
    FROM timeline
    WHERE status_name IS NOT NULL
    QUALIFY status_name IS DISTINCT FROM lag(status_name) OVER (PARTITION BY id ORDER BY changed_at)
),
steps AS (
    SELECT id, status_name AS from_status, lead(status_name) OVER in_order AS to_status,
        date_diff('microsecond', changed_at, lead(changed_at) OVER in_order) / 3.6e9 AS hours
    FROM stays
    WINDOW in_order AS (PARTITION BY id ORDER BY changed_at)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT id) AS lead_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(hours) AS mean_hours
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
