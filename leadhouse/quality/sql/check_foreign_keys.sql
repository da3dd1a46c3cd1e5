WITH used (table_name, column_name, missing_value) AS (
    SELECT 'raw_sales',
        unnest(['lead_id', 'compound_id', 'property_type_id', 'date_of_reservation', 'date_of_contraction']),
        unnest([
            lead_id, coalesce(compound_id, 0), property_type_id,
            strftime(date_of_reservation, '%Y%m%d')::BIGINT, strftime(date_of_contraction, '%Y%m%d')::BIGINT
        ])
    FROM raw_sales
    UNION ALL
    SELECT 'raw_leads', unnest(['customer_id', 'user_id', 'compound_id', 'lead_type_id']),
        unnest([customer_id, coalesce(user_id, 0), coalesce(compound_id, 0), coalesce(lead_type_id, 1)])
    FROM raw_leads
    UNION ALL
    SELECT 'compounds', unnest(['area_id', 'developer_id']), unnest([area_id, developer_id]) FROM compounds
),
known (column_name, missing_value) AS (
    SELECT 'lead_id', id FROM raw_leads
    UNION SELECT 'customer_id', customer_id FROM raw_customers
    UNION SELECT 'user_id', user_id FROM agents
    UNION SELECT 'compound_id', compound_id FROM compounds
    UNION SELECT 'area_id', area_id FROM areas
    UNION SELECT 'developer_id', developer_id FROM developers
    UNION SELECT 'property_type_id', property_type_id FROM property_types
    UNION SELECT 'property_type_id', property_type_id FROM raw_sales WHERE property_type IS NOT NULL
    UNION SELECT 'lead_type_id', lead_type_id FROM lead_types
    UNION SELECT 'lead_type_id', coalesce(lead_type_id, 1) FROM raw_leads WHERE lead_type IS NOT NULL
    UNION SELECT unnest(['date_of_reservation', 'date_of_contraction']), * FROM generate_series(20221201, 20221231)
)
SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM used
ANTI JOIN known USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
