WITH versions AS (
    SELECT id AS lead_id, updated_at, created_at, min(imported_on) AS arrived_on,
        rank() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1 AS newest
    FROM raw_leads
    WHERE id IS NOT NULL
    GROUP BY id, updated_at, created_at
)
SELECT lead_id, updated_at, created_at, arrived_on,
    (arrived_on - coalesce(updated_at, created_at)::DATE)::INTEGER AS days_late, newest
FROM versions
WINDOW earlier AS (ORDER BY arrived_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY (updated_at > greatest(max(updated_at) OVER earlier, TIMESTAMP '1900-01-01')) IS NOT TRUE
    AND (created_at > greatest(max(created_at) OVER earlier, TIMESTAMP '1900-01-01')) IS NOT TRUE
