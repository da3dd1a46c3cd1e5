WITH pairs (dimension, id, label, imported_on) AS (
    SELECT 'lead_type', coalesce(lead_type_id, 1), lead_type, imported_on FROM raw_leads
    UNION ALL SELECT 'property_type', property_type_id, property_type, imported_on FROM raw_sales
    UNION ALL SELECT 'area', area_id, location, imported_on FROM raw_leads
    UNION ALL SELECT 'area', area_id, unit_location, imported_on FROM raw_sales
)
SELECT dimension, id, label, count(*) AS row_count, min(imported_on) AS first_imported,
    max(imported_on) AS last_imported,
    row_number() OVER (PARTITION BY dimension, id ORDER BY count(*) DESC, label) = 1 AS most_used
FROM pairs
WHERE id IS NOT NULL AND label IS NOT NULL
GROUP BY dimension, id, label
QUALIFY count(*) OVER (PARTITION BY dimension, id) > 1
