WITH ${timeline},
starts AS (
    SELECT *
    FROM timeline
    WINDOW in_order AS (PARTITION BY id ORDER BY changed_at)
    QUALIFY row_number() OVER in_order = 1 OR status_name IS DISTINCT FROM lag(status_name) OVER in_order
        OR user_id IS DISTINCT FROM lag(user_id) OVER in_order
)
SELECT id AS lead_id, (row_number() OVER in_order)::INTEGER AS period_no, status_name, user_id,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY id ORDER BY changed_at)
