WITH ${sales},
dated AS (SELECT date_of_reservation::DATE AS full_date, price FROM sales WHERE date_of_reservation > '1900-01-01'),
series AS (
    SELECT full_date, count(price) AS sale_count, coalesce(sum(price), 0)::BIGINT AS unit_value
    FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM dated)
    LEFT JOIN dated USING (full_date)
    GROUP BY full_date
)
SELECT *, (sum(unit_value) OVER (ORDER BY full_date ROWS 6 PRECEDING))::BIGINT AS value_7d,
    (sum(unit_value) OVER (PARTITION BY year(full_date) ORDER BY full_date))::BIGINT AS value_ytd,
    lag(unit_value, 364) OVER (ORDER BY full_date) AS value_year_ago
FROM series
