WITH ${leads},
steps AS (
    SELECT *, lag(id) OVER in_order AS previous_lead_id,
        (created_at <= lag(created_at) OVER in_order + INTERVAL 720 HOUR) IS TRUE AS continues
    FROM leads
    WHERE customer_id IS NOT NULL AND compound_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id, compound_id ORDER BY created_at, id)
),
chains AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (ORDER BY customer_id, compound_id, created_at, id) AS chain_no
    FROM steps
)
SELECT id AS lead_id, previous_lead_id, first_value(id) OVER in_chain AS first_lead_id,
    (user_id != first_value(user_id) OVER in_chain) IS TRUE AS other_agent, merged IS TRUE AS is_merged
FROM chains
WINDOW in_chain AS (PARTITION BY chain_no ORDER BY created_at, id)
QUALIFY continues
