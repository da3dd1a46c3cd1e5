WITH ${sales},
passing AS (
    SELECT *
    FROM raw_sales
    WHERE id IS NOT NULL
    WINDOW earlier AS (ORDER BY imported_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY date_of_reservation > greatest(max(date_of_reservation::DATE) OVER earlier, DATE '1900-01-01')
),
loaded AS (
    SELECT id, date_of_contraction, coalesce(TRY_CAST(trunc(unit_value) AS INTEGER), 0) AS price,
        coalesce(TRY_CAST(trunc(actual_value) AS INTEGER), 0) AS actual
    FROM passing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY imported_on, passing) = 1
)
SELECT date_trunc('month', date_of_reservation)::DATE AS reservation_month,
    CASE
        WHEN loaded.id IS NULL THEN 'missed'
        WHEN loaded.date_of_contraction IS DISTINCT FROM sales.date_of_contraction
            OR loaded.price != sales.price OR loaded.actual != sales.actual THEN 'stale'
        ELSE 'same' END AS outcome,
    count(*) AS sale_count, sum(sales.price)::BIGINT AS source_value,
    coalesce(sum(loaded.price), 0)::BIGINT AS loaded_value
FROM sales
LEFT JOIN loaded ON loaded.id = sales.id
GROUP BY ALL
