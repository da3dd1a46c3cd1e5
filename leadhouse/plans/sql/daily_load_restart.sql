WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01'), (2, 'infinity')),
${lead_loads},
${sale_rows},
${sale_loads}
SELECT 'fct_leads' AS table_name, id, coalesce(TRY_CAST(trunc(budget) AS INTEGER), 0) AS amount
FROM lead_rows
WHERE row_no IN (SELECT row_no FROM lead_facts WHERE run_no = 2)
UNION ALL
SELECT 'fct_sales', id, fact.unit_value
FROM sale_rows
WHERE row_no IN (SELECT row_no FROM sale_facts WHERE run_no = 2)
