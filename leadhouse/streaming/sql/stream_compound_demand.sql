SELECT created_at::DATE - days_in::INTEGER AS window_start, compound_id, name AS compound_name,
    count(DISTINCT id) AS lead_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT id, customer_id, compound_id, created_at, unnest(range(7)) AS days_in FROM raw_leads)
LEFT JOIN compounds USING (compound_id)
WHERE id IS NOT NULL AND compound_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
