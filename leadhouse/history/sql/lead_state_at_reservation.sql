WITH ${timeline},
${sales}
SELECT sales.id AS sale_id, lead_id, changed_at AS state_time, user_id, status_name,
    TRY_CAST(trunc(budget) AS INTEGER) AS budget
FROM sales
LEFT JOIN timeline ON timeline.id = lead_id AND changed_at <= date_of_reservation
QUALIFY row_number() OVER (PARTITION BY sales.id ORDER BY changed_at DESC) = 1
