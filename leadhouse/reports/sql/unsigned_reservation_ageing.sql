WITH ${leads},
${sales},
waiting AS (
    SELECT *, (DATE '2023-01-01' - date_of_reservation::DATE)::INTEGER AS days
    FROM sales
    WHERE date_of_reservation > '1900-01-01' AND date_of_reservation < '2023-01-01'
        AND (date_of_contraction IS NULL OR date_of_contraction >= '2023-01-01')
)
SELECT department,
    CASE WHEN days > 180 THEN '181+' WHEN days > 90 THEN '91-180' WHEN days > 30 THEN '31-90' ELSE '1-30' END
        AS age_band,
    count(*) AS sale_count, sum(price)::BIGINT AS unit_value, sum(expected)::BIGINT AS expected_value,
    max(days) AS oldest_days
FROM waiting
LEFT JOIN leads ON leads.id = lead_id
LEFT JOIN agents USING (user_id)
GROUP BY ALL
