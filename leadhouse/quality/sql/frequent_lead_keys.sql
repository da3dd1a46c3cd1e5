SELECT column_name, key_value, count(*) AS row_estimate
FROM (SELECT COLUMNS(['customer_id', 'user_id', 'compound_id', 'campaign'])::VARCHAR FROM raw_leads)
    UNPIVOT (key_value FOR column_name IN (customer_id, user_id, compound_id, campaign))
GROUP BY column_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_leads)
