WITH newest_labels AS (
    SELECT property_type_id,
        first(property_type ORDER BY imported_on > '2022-12-01' DESC, id NULLS LAST, property_type) AS label
    FROM raw_sales
    WHERE property_type_id IS NOT NULL AND property_type IS NOT NULL
    GROUP BY property_type_id
)
SELECT property_type_id, coalesce(label, property_type) AS property_type
FROM property_types
FULL JOIN newest_labels USING (property_type_id)
