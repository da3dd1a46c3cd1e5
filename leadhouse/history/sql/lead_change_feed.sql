WITH ${leads},
old_leads AS (
    SELECT *
    FROM raw_leads AS source_row
    WHERE id IS NOT NULL AND imported_on <= '2022-12-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, source_row) = 1
),
cells AS (
    -- Adding 0 makes a negative zero read like the zero that it equals.
    SELECT id, is_old, [CAST(COLUMNS(* EXCLUDE (id, is_old, imported_on, whole_budget)) AS VARCHAR)]
    FROM (
        SELECT * REPLACE (budget + 0 AS budget)
        FROM (SELECT *, false AS is_old FROM leads UNION ALL BY NAME SELECT *, true AS is_old FROM old_leads)
    )
),
differences AS (
    SELECT id, column_name
    FROM cells UNPIVOT (cell FOR column_name IN (* EXCLUDE (id, is_old)))
    GROUP BY id, column_name
    HAVING count(DISTINCT cell) = 2
),
updates AS (
    SELECT id, string_agg(column_name, ',' ORDER BY column_no) AS changed_columns
    FROM differences
    JOIN (SELECT column_name, row_number() OVER () AS column_no FROM (DESCRIBE raw_leads)) USING (column_name)
    GROUP BY id
)
SELECT leads.id AS lead_id, if(old_leads.id IS NULL, 'insert', 'update') AS change_type, changed_columns,
    old_leads.status_name AS old_status, leads.status_name AS new_status
FROM leads
LEFT JOIN old_leads ON old_leads.id = leads.id
LEFT JOIN updates ON updates.id = leads.id
WHERE old_leads.id IS NULL OR updates.id IS NOT NULL
