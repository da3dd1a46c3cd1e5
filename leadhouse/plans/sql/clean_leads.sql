WITH ${call_times},
kept AS (
    SELECT *
    FROM raw_leads AS source_row
    WHERE id IS NOT NULL AND (isnan(budget) OR (budget >= -(2 ** 63) AND budget < 2 ** 63)) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, source_row) = 1
)
SELECT id AS lead_id, coalesce(user_id, 0) AS user_id, customer_id, coalesce(compound_id, 0) AS compound_id,
    coalesce(developer_id, 0) AS developer_id, coalesce(area_id, 0) AS area_id,
    coalesce(lead_type_id, 1) AS lead_type_id, lead_type, coalesce(TRY_CAST(trunc(budget) AS BIGINT), 0) AS budget,
    buyer IS TRUE AS is_buyer, seller IS TRUE AS is_seller, commercial IS TRUE AS is_commercial,
    merged IS TRUE AS is_merged, do_not_call IS TRUE AS do_not_call, coalesce(meeting_flag, 0) AS meeting_flag,
    lead_source, campaign, method_of_contact, status_name, category AS time_to_call, location, created_at,
    updated_at, date_of_last_request, date_of_last_contact
FROM kept
JOIN call_times ON wish IS NOT DISTINCT FROM best_time_to_call
