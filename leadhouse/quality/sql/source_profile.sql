WITH filled AS (
    SELECT 'raw_leads' AS table_name, *
    FROM (
        SELECT count(*) AS row_count, count(*) FILTER (NOT isnan(budget)) AS budget,
            count(COLUMNS(* EXCLUDE (budget, imported_on)))
        FROM raw_leads
    ) UNPIVOT (non_null FOR column_name IN (* EXCLUDE (row_count)))
    JOIN (SELECT column_name, column_type FROM (DESCRIBE raw_leads)) USING (column_name)
    UNION ALL
    SELECT 'raw_sales', *
    FROM (
        SELECT count(*) AS row_count,
            count(*) FILTER (NOT isnan(unit_value)) AS unit_value,
            count(*) FILTER (NOT isnan(expected_value)) AS expected_value,
            count(*) FILTER (NOT isnan(actual_value)) AS actual_value,
            count(*) FILTER (NOT isnan(years_of_payment)) AS years_of_payment,
            count(COLUMNS(* EXCLUDE (unit_value, expected_value, actual_value, years_of_payment, imported_on)))
        FROM raw_sales
    ) UNPIVOT (non_null FOR column_name IN (* EXCLUDE (row_count)))
    JOIN (SELECT column_name, column_type FROM (DESCRIBE raw_sales)) USING (column_name)
)
SELECT table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
        AS data_type,
    row_count, non_null
FROM filled
