WITH ${leads},
${sales}
SELECT sales.id AS sale_id, lead_id, date_trunc('month', date_of_reservation)::DATE AS reservation_month,
    price AS unit_value, customer_id, lead_source, agents.name AS agent_name, department,
    compounds.name AS compound_name, areas.location AS area_name, region, developers.name AS developer_name
FROM sales
LEFT JOIN leads ON leads.id = lead_id
LEFT JOIN agents USING (user_id)
LEFT JOIN compounds ON compounds.compound_id = sales.compound_id
LEFT JOIN areas ON areas.area_id = compounds.area_id
LEFT JOIN developers ON developers.developer_id = compounds.developer_id
