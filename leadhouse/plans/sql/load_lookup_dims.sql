WITH listed (table_name, id, label) AS (
    SELECT 'dim_user', user_id, name FROM agents
    UNION ALL SELECT 'dim_compound', compound_id, name FROM compounds
    UNION ALL SELECT 'dim_area', area_id, location FROM areas
    UNION ALL SELECT 'dim_developer', developer_id, name FROM developers
),
mentions (ids) AS (
    SELECT [0, 0, 0, 0]
    UNION SELECT [user_id, compound_id, area_id, developer_id] FROM raw_leads
    UNION SELECT [NULL, compound_id, area_id, NULL] FROM raw_sales
    UNION SELECT [NULL, compound_id, area_id, developer_id] FROM compounds
),
in_use AS (
    SELECT DISTINCT unnest(['dim_user', 'dim_compound', 'dim_area', 'dim_developer']) AS table_name,
        unnest(ids) AS id
    FROM mentions
)
SELECT *, false AS placeholder FROM listed
UNION ALL
SELECT table_name, id, 'Unknown', true FROM in_use ANTI JOIN listed USING (table_name, id) WHERE id IS NOT NULL
