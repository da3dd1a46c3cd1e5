WITH ${sales},
centred AS (
    SELECT id AS sale_id, area_id, property_type_id, price, median(price::DOUBLE) OVER peers AS median_price
    FROM sales
    WHERE price > 0 AND area_id IS NOT NULL AND property_type_id IS NOT NULL
    WINDOW peers AS (PARTITION BY area_id, property_type_id)
    QUALIFY count(*) OVER peers >= 5
)
SELECT *, median(abs(price - median_price)) OVER (PARTITION BY area_id, property_type_id) AS spread
FROM centred
QUALIFY spread > 0 AND abs(price - median_price) > 6 * spread
