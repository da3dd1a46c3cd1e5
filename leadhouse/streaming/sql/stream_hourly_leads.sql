SELECT date_trunc('hour', created_at) AS hour_start, lead_source, count(DISTINCT id) AS lead_count
FROM raw_leads
WHERE id IS NOT NULL AND imported_on <= created_at::DATE + 7
GROUP BY ALL
