WITH ${customers}
SELECT * EXCLUDE (imported_on), false AS placeholder FROM customers
UNION ALL BY NAME
SELECT DISTINCT customer_id, true AS placeholder
FROM raw_leads
ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
