WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE 'infinity')),
${lead_loads},
${sale_rows}
SELECT if(valid, '', 'quarantined_') || source AS table_name, imported_on, count(*) AS row_count,
    count(DISTINCT id) AS id_count, max(moment) AS latest
FROM (
    SELECT 'leads' AS source, valid, imported_on, id, updated_at AS moment FROM lead_rows
    UNION ALL
    SELECT 'sales', valid, imported_on, id, date_of_reservation FROM sale_rows
)
GROUP BY ALL
