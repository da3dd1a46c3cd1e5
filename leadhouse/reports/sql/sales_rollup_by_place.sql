WITH ${sales}
SELECT CASE grouping(region, area_id, compound_id)
        WHEN 0 THEN 'compound' WHEN 1 THEN 'area' WHEN 3 THEN 'region' ELSE 'total' END AS place_level,
    region, area_id, compound_id, count(*) AS sale_count, count(date_of_contraction) AS signed_count,
    sum(price)::BIGINT AS unit_value, sum(actual)::BIGINT AS actual_value
FROM sales
LEFT JOIN areas USING (area_id)
GROUP BY ROLLUP (region, area_id, compound_id)
HAVING count(*) > 0
