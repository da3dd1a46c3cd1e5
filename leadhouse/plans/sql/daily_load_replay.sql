WITH RECURSIVE runs AS (SELECT n::INTEGER AS run_no, DATE '2022-12-25' + run_no AS through FROM range(1, 8) AS days (n)),
${lead_loads},
${sale_rows},
${sale_loads}
SELECT through AS run_date, lead_marks.total_rows AS lead_rows, sale_marks.total_rows AS sale_rows,
    updated_mark, created_mark, sales_mark
FROM runs
JOIN lead_marks USING (run_no)
JOIN sale_marks USING (run_no)
