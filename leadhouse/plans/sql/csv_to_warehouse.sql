WITH ${csv_lines},
fates AS (
    SELECT table_name, f[1]::BIGINT AS id, CASE
        WHEN f IS NULL THEN 'malformed'
        WHEN (greatest(f[22]::TIMESTAMP, f[23]::TIMESTAMP) > '1900-01-01') IS NOT TRUE THEN 'not_extracted'
        WHEN id IS NULL OR trunc(nullif(f[9], 'NaN')::DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
            THEN 'rejected'
        ELSE 'accepted' END AS fate
    FROM csv_lines
    WHERE table_name = 'fct_leads'
    UNION ALL
    SELECT table_name, f[1]::BIGINT, CASE
        WHEN f IS NULL THEN 'malformed'
        WHEN (f[3]::TIMESTAMP > '1900-01-01') IS NOT TRUE THEN 'not_extracted'
        WHEN f[1] IS NULL OR f[2] IS NULL OR f[5] IS NULL OR abs(nullif(f[10], 'NaN')::DOUBLE) >= 999.95
            OR list_bool_or([
                trunc(nullif(amount, 'NaN')::DOUBLE) NOT BETWEEN -2147483648 AND 2147483647 FOR amount IN f[7:9]
            ]) THEN 'rejected'
        ELSE 'accepted' END
    FROM csv_lines
    WHERE table_name = 'fct_sales'
)
SELECT table_name, count(fate) AS line_count, count(*) FILTER (fate = 'malformed') AS malformed,
    count(*) FILTER (fate = 'not_extracted') AS not_extracted, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'accepted') - count(DISTINCT id) FILTER (fate = 'accepted') AS superseded,
    count(DISTINCT id) FILTER (fate = 'accepted') AS loaded
FROM (VALUES ('fct_leads'), ('fct_sales')) AS facts (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
