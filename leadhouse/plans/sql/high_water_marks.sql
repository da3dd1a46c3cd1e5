WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01')),
${lead_loads},
${sale_rows},
${sale_loads}
SELECT updated_mark, created_mark, sales_mark FROM lead_marks JOIN sale_marks USING (run_no) WHERE run_no = 1
