WITH ${leads},
${sales}
SELECT leads.area_id AS asked_area_id, sales.area_id AS bought_area_id, count(*) AS sale_count,
    count(DISTINCT lead_id) AS lead_count, sum(price)::BIGINT AS unit_value,
    count(*) / sum(count(*)) OVER (PARTITION BY leads.area_id) AS share
FROM sales
JOIN leads ON leads.id = lead_id
WHERE leads.area_id IS NOT NULL AND sales.area_id IS NOT NULL
GROUP BY leads.area_id, sales.area_id
