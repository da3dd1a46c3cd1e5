WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01'), (2, 'infinity')),
${sale_rows},
${sale_loads}
SELECT fact.*
FROM sale_rows
WHERE row_no IN (SELECT row_no FROM sale_facts WHERE run_no = 2)
