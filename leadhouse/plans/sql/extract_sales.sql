WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01')),
${sale_rows},
${sale_loads}
SELECT * EXCLUDE (imported_on) RENAME (id AS sale_id)
FROM raw_sales
WHERE date_of_reservation > (SELECT sales_mark FROM sale_marks WHERE run_no = 1)
