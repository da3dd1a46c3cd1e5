WITH cells AS (
    SELECT 'raw_leads' AS table_name, id, imported_on, unnest(['id', 'budget']) AS column_name,
        unnest([id, budget]) AS cell
    FROM raw_leads
    UNION ALL
    SELECT 'raw_sales', id, imported_on,
        unnest(['id', 'lead_id', 'property_type_id', 'unit_value', 'expected_value', 'actual_value', 'years_of_payment']),
        unnest([id, lead_id, property_type_id, unit_value, expected_value, actual_value, years_of_payment])
    FROM raw_sales
)
SELECT table_name, id, imported_on, column_name, if(column_name LIKE '%id', 'missing', 'out_of_range') AS reason
FROM cells
WHERE CASE
    WHEN column_name LIKE '%id' THEN cell IS NULL
    WHEN isnan(cell) THEN false
    WHEN column_name = 'years_of_payment' THEN abs(cell) >= 999.95
    ELSE trunc(cell) NOT BETWEEN -2147483648 AND 2147483647 END
