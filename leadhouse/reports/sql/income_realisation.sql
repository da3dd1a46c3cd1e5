WITH ${sales},
signed AS (
    SELECT *, TRY_CAST(trunc(expected_value) AS INTEGER) IS NOT NULL
        AND TRY_CAST(trunc(actual_value) AS INTEGER) IS NOT NULL AS comparable
    FROM sales
    WHERE date_of_contraction IS NOT NULL
)
SELECT date_trunc('month', date_of_contraction)::DATE AS contract_month, developer_id, count(*) AS signed_count,
    count(*) FILTER (comparable) AS comparable_count, sum(if(comparable, expected, 0))::BIGINT AS expected_value,
    sum(if(comparable, actual, 0))::BIGINT AS actual_value,
    count(*) FILTER (comparable AND actual < expected) AS short_count,
    sum(actual) FILTER (comparable) / nullif(sum(expected) FILTER (comparable), 0) AS realisation
FROM signed
LEFT JOIN compounds USING (compound_id)
GROUP BY ALL
