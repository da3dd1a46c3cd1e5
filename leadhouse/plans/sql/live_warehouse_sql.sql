WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01'), (2, 'infinity')),
${lead_loads},
${stored_leads},
${sale_rows},
${sale_loads},
placed AS (
    SELECT run_no, id AS lead_id, department, status_name, amount
    FROM stored_leads
    LEFT JOIN agents ON agents.user_id = coalesce(stored_leads.user_id, 0)
)
SELECT run_no, department, status_name, count(amount) AS lead_count, coalesce(sum(amount), 0)::BIGINT AS budget,
    count(price) AS sale_count, coalesce(sum(price), 0)::BIGINT AS unit_value
FROM (
    FROM placed
    UNION ALL BY NAME
    SELECT run_no, department, status_name, fact.unit_value AS price
    FROM sale_facts
    JOIN sale_rows USING (row_no)
    LEFT JOIN placed USING (run_no, lead_id)
)
GROUP BY ALL
