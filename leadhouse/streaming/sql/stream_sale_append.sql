WITH ${sale_rows}
SELECT fact.*
FROM sale_rows
WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY imported_on, row_no) = 1
