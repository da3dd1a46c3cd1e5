WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01'), (2, 'infinity'), (3, 'infinity')),
${lead_loads},
${sale_rows},
${sale_loads},
batches AS (
    SELECT runs.run_no, 'fct_leads' AS table_name, id, valid, before.total_rows AS rows_before, after.total_rows
    FROM runs
    JOIN lead_marks AS after USING (run_no)
    JOIN lead_marks AS before ON before.run_no = runs.run_no - 1
    LEFT JOIN lead_rows
        ON imported_on <= through AND (updated_at > before.updated_mark OR created_at > before.created_mark)
    UNION ALL
    SELECT runs.run_no, 'fct_sales', id, valid, before.total_rows, after.total_rows
    FROM runs
    JOIN sale_marks AS after USING (run_no)
    JOIN sale_marks AS before ON before.run_no = runs.run_no - 1
    LEFT JOIN sale_rows ON imported_on <= through AND date_of_reservation > before.sales_mark
)
SELECT run_no, table_name, count(valid) AS extracted, count(*) FILTER (NOT valid) AS rejected,
    total_rows - rows_before AS inserted,
    if(table_name = 'fct_leads', count(DISTINCT id) FILTER (valid) - (total_rows - rows_before), 0) AS overwritten,
    total_rows
FROM batches
GROUP BY run_no, table_name, rows_before, total_rows
