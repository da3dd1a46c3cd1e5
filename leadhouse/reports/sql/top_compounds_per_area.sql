WITH ${sales}
SELECT year(date_of_reservation)::INTEGER AS reservation_year, compounds.area_id,
    (row_number() OVER (PARTITION BY reservation_year, compounds.area_id ORDER BY sum(price) DESC, compound_id))
        ::INTEGER AS place,
    compound_id, name AS compound_name, count(*) AS sale_count, sum(price)::BIGINT AS unit_value
FROM sales
JOIN compounds USING (compound_id)
WHERE date_of_reservation > '1900-01-01' AND compounds.area_id IS NOT NULL
GROUP BY reservation_year, compounds.area_id, compound_id, name
QUALIFY place <= 3
