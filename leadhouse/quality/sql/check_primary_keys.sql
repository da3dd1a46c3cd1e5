WITH keyed (table_name, key_value, content) AS (
    SELECT 'raw_leads', id, dense_rank() OVER (ORDER BY record)
    FROM (SELECT * EXCLUDE (imported_on) FROM raw_leads) AS record
    UNION ALL
    SELECT 'raw_sales', id, dense_rank() OVER (ORDER BY record)
    FROM (SELECT * EXCLUDE (imported_on) FROM raw_sales) AS record
    UNION ALL
    SELECT 'raw_customers', customer_id, dense_rank() OVER (ORDER BY record)
    FROM (SELECT * EXCLUDE (imported_on) FROM raw_customers) AS record
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
