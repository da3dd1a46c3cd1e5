WITH span AS (
    SELECT least(min(moment)::DATE, DATE '2022-12-01') AS first_day,
        greatest(max(moment)::DATE, DATE '2022-12-31') AS last_day
    FROM (SELECT unnest([date_of_reservation, date_of_contraction]) AS moment FROM raw_sales)
    WHERE moment > '1900-01-01'
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_id, d::DATE AS full_date, day(d)::INTEGER AS day,
    month(d)::INTEGER AS month, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
    dayofweek(d)::INTEGER AS day_of_week
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM span)
