WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE 'infinity')),
${lead_loads},
${sale_rows},
${sale_loads},
members (table_name, id, was_stored) AS (
    SELECT 'dim_lead_type', lead_type_id, true FROM lead_types
    UNION SELECT 'dim_property_type', property_type_id, true FROM property_types
    UNION SELECT 'fct_leads', id, false FROM lead_facts
    UNION SELECT 'fct_sales', id, false FROM sale_facts
    UNION
    SELECT 'dim_lead_type', coalesce(lead_type_id, 1), false
    FROM lead_rows
    WHERE lead_type IS NOT NULL AND row_no IN (SELECT row_no FROM lead_facts)
    UNION
    SELECT 'dim_property_type', property_type_id, false
    FROM sale_rows
    WHERE valid AND property_type IS NOT NULL AND date_of_reservation > '1900-01-01'
)
SELECT table_name, count(DISTINCT id) - count(id) FILTER (was_stored) AS inserted,
    count(id) - count(DISTINCT id) AS overwritten, count(DISTINCT id) AS total_rows
FROM unnest(['dim_lead_type', 'dim_property_type', 'fct_leads', 'fct_sales']) AS loaded (table_name)
LEFT JOIN members USING (table_name)
GROUP BY table_name
