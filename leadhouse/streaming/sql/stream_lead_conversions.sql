SELECT DISTINCT raw_sales.id AS sale_id, lead_id, created_at, date_of_reservation,
    (date_of_reservation::DATE - created_at::DATE)::INTEGER AS days_to_reserve
FROM raw_sales
JOIN raw_leads ON raw_leads.id = lead_id
WHERE raw_sales.id IS NOT NULL AND days_to_reserve BETWEEN 0 AND 30
