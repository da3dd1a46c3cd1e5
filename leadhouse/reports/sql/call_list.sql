WITH ${leads},
${sales},
${call_times},
chosen AS (
    SELECT customer_id, id AS lead_id, coalesce(user_id, 0) AS user_id, date_of_last_contact,
        category AS time_to_call
    FROM leads
    JOIN call_times ON wish IS NOT DISTINCT FROM best_time_to_call
    WHERE customer_id IS NOT NULL AND (status_name IN ('Won', 'Lost')) IS NOT TRUE AND merged IS NOT TRUE
        AND NOT EXISTS (FROM sales WHERE sales.lead_id = leads.id)
        AND NOT EXISTS (FROM leads AS other WHERE other.customer_id = leads.customer_id AND other.do_not_call)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)
SELECT *,
    (row_number() OVER (PARTITION BY user_id ORDER BY date_of_last_contact NULLS FIRST, lead_id))::INTEGER AS queue_no
FROM chosen
