-- Placeholders and the extended calendar satisfy all keys but these four.
WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE 'infinity')),
${lead_loads},
${sale_rows},
${sale_loads},
stored_leads AS (
    SELECT id, coalesce(lead_type_id, 1) AS lead_type_id, lead_type
    FROM lead_rows
    WHERE row_no IN (SELECT row_no FROM lead_facts)
),
stored_sales AS (SELECT * FROM sale_rows WHERE row_no IN (SELECT row_no FROM sale_facts)),
dangling (table_name, column_name, value) AS (
    SELECT 'fct_sales', 'lead_id', lead_id FROM stored_sales WHERE lead_id NOT IN (SELECT id FROM stored_leads)
    UNION ALL
    SELECT 'fct_sales', 'date_of_contraction_id', fact.date_of_contraction_id
    FROM stored_sales
    WHERE date_of_contraction < (
        SELECT min(moment)::DATE
        FROM (SELECT unnest([date_of_reservation, date_of_contraction]) AS moment FROM raw_sales)
        WHERE moment > '1900-01-01'
    )
    UNION ALL
    SELECT 'fct_sales', 'property_type_id', property_type_id
    FROM stored_sales
    ANTI JOIN property_types USING (property_type_id)
    ANTI JOIN (FROM sale_rows WHERE valid AND property_type IS NOT NULL AND date_of_reservation > '1900-01-01')
        USING (property_type_id)
    UNION ALL
    SELECT 'fct_leads', 'lead_type_id', lead_type_id
    FROM stored_leads
    ANTI JOIN lead_types USING (lead_type_id)
    ANTI JOIN (FROM stored_leads WHERE lead_type IS NOT NULL) USING (lead_type_id)
)
SELECT table_name, column_name, 'orphan' AS problem, value, count(*) AS row_count FROM dangling GROUP BY ALL
