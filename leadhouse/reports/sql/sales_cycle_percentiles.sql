WITH ${leads},
${sales},
durations AS (
    SELECT unnest(['to_reservation', 'to_contract']) AS stage, property_type_id,
        unnest([date_of_reservation::DATE - created_at::DATE, date_of_contraction::DATE - date_of_reservation::DATE])
            ::INTEGER AS days
    FROM sales
    LEFT JOIN leads ON leads.id = lead_id
    WHERE date_of_reservation > '1900-01-01'
)
SELECT stage, property_type_id, count(*) AS sale_count,
    list(days ORDER BY days)[ceil(0.5 * count(*))::BIGINT] AS p50_days,
    list(days ORDER BY days)[ceil(0.9 * count(*))::BIGINT] AS p90_days,
    list(days ORDER BY days)[ceil(0.99 * count(*))::BIGINT] AS p99_days,
    avg(days) AS mean_days
FROM durations
WHERE days >= 0
GROUP BY ALL
