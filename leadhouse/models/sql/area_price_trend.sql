WITH ${sales},
centred AS (
    SELECT area_id, property_type_id, date_of_reservation::DATE - DATE '2022-01-01' AS day_no,
        (day_no - avg(day_no) OVER of_type) / 365 AS t, ln(price) - avg(ln(price)) OVER of_type AS y,
        day_no > min(day_no) OVER of_type AS on_later_day
    FROM sales
    WHERE price > 0 AND area_id IS NOT NULL AND property_type_id IS NOT NULL AND date_of_reservation > '1900-01-01'
    WINDOW of_type AS (PARTITION BY area_id, property_type_id)
)
SELECT area_id, count(*) AS sale_count, count(DISTINCT property_type_id) AS type_count,
    if(count(*) >= 10 AND bool_or(on_later_day), exp(sum(t * y) / sum(t * t)), NULL) AS yearly_factor
FROM centred
GROUP BY area_id
