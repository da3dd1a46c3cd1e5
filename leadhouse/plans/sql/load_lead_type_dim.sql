WITH batches AS (
    SELECT imported_on > '2022-12-01' AS is_second, id, coalesce(lead_type_id, 1) AS type_id, lead_type AS label
    FROM raw_leads AS source_row
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_second, id ORDER BY updated_at DESC NULLS LAST, source_row) = 1
),
newest_labels AS (
    SELECT type_id AS lead_type_id, first(label ORDER BY is_second DESC, id) AS label
    FROM batches
    WHERE label IS NOT NULL
    GROUP BY type_id
)
SELECT lead_type_id, coalesce(label, lead_type) AS lead_type, description
FROM lead_types
FULL JOIN newest_labels USING (lead_type_id)
