WITH ${sales}
SELECT grouping(reservation_quarter, property_type_id, sale_category)::INTEGER AS rolled_up, reservation_quarter,
    property_type_id, sale_category, count(*) AS sale_count, count(DISTINCT lead_id) AS lead_count,
    sum(price)::BIGINT AS unit_value, avg(price) FILTER (price > 0) AS mean_price
FROM (SELECT *, date_trunc('quarter', date_of_reservation)::DATE AS reservation_quarter FROM sales)
GROUP BY CUBE (reservation_quarter, property_type_id, sale_category)
HAVING count(*) > 0
