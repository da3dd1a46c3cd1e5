WITH ${csv_lines}
SELECT file_name, count(f) AS accepted, count(rejected_line) AS rejected, max(f[3]::TIMESTAMP) AS last_reservation
FROM csv_lines
WHERE table_name = 'fct_sales'
GROUP BY file_name
