WITH ${customers},
${leads},
${sales}
SELECT customer_id, name, customer_type, count(DISTINCT leads.id) AS lead_count,
    count(DISTINCT leads.compound_id) AS compound_count, min(created_at) AS first_enquiry,
    max(created_at) AS last_enquiry, bool_or(do_not_call IS TRUE) AS do_not_call, count(sales.id) AS sale_count,
    coalesce(sum(price), 0)::BIGINT AS unit_value, max(date_of_reservation) AS last_reservation
FROM customers
FULL JOIN leads USING (customer_id)
LEFT JOIN sales ON lead_id = leads.id
WHERE customer_id IS NOT NULL
GROUP BY 1, 2, 3
