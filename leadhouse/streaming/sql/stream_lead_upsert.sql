WITH latest AS (
    SELECT *
    FROM raw_leads AS source_row
    WHERE id IS NOT NULL AND (isnan(budget) OR trunc(budget) BETWEEN -2147483648 AND 2147483647) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, source_row) = 1
)
SELECT id AS lead_id, customer_id, coalesce(user_id, 0) AS user_id, coalesce(compound_id, 0) AS compound_id,
    coalesce(lead_type_id, 1) AS lead_type_id, coalesce(TRY_CAST(trunc(budget) AS INTEGER), 0) AS budget,
    do_not_call IS TRUE AS do_not_call, status_name, created_at, updated_at
FROM latest
