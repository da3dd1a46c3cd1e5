WITH events (table_name, happened_at, arrived_on) AS (
    SELECT 'raw_leads', coalesce(updated_at, created_at), min(imported_on)
    FROM raw_leads
    WHERE id IS NOT NULL
    GROUP BY id, 2
    UNION ALL
    SELECT 'raw_sales', date_of_reservation, min(imported_on) FROM raw_sales WHERE id IS NOT NULL GROUP BY id, 2
)
SELECT table_name, date_trunc('month', arrived_on)::DATE AS import_month, count(*) AS arrivals,
    count(*) FILTER (days > 1) AS late,
    list(days ORDER BY days)[ceil(0.5 * count(*))::BIGINT] AS p50_days,
    list(days ORDER BY days)[ceil(0.95 * count(*))::BIGINT] AS p95_days,
    list(days ORDER BY days)[ceil(0.99 * count(*))::BIGINT] AS p99_days,
    max(days) AS max_days
FROM (SELECT *, (arrived_on - happened_at::DATE)::INTEGER AS days FROM events WHERE happened_at > '1900-01-01')
GROUP BY ALL
