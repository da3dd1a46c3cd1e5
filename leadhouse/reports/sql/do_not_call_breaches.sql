WITH contacts AS (
    SELECT DISTINCT customer_id, id, date_of_last_contact,
        min(coalesce(updated_at, created_at)) FILTER (do_not_call) OVER (PARTITION BY customer_id) AS opted_out_at
    FROM raw_leads
    WHERE id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id, opted_out_at, count(*) AS breaches, count(DISTINCT id) AS lead_count,
    min(date_of_last_contact) AS first_breach, max(date_of_last_contact) AS last_breach
FROM contacts
WHERE date_of_last_contact > opted_out_at
GROUP BY ALL
