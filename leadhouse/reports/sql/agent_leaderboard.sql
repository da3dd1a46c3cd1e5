WITH ${leads},
${sales},
totals AS (
    SELECT date_trunc('quarter', created_at)::DATE AS created_quarter, coalesce(leads.user_id, 0) AS user_id,
        department, count(DISTINCT leads.id) AS lead_count, count(DISTINCT lead_id) AS converted,
        count(sales.id) AS sale_count, coalesce(sum(price), 0)::BIGINT AS unit_value
    FROM leads
    LEFT JOIN sales ON lead_id = leads.id
    LEFT JOIN agents ON agents.user_id = coalesce(leads.user_id, 0)
    WHERE created_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, (rank() OVER (PARTITION BY created_quarter, department ORDER BY unit_value DESC))::INTEGER AS value_rank
FROM totals
