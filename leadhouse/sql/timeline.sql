timeline AS (
    -- One row per lead and moment of change.
    SELECT *, coalesce(updated_at, created_at) AS changed_at
    FROM raw_leads AS source_row
    WHERE id IS NOT NULL AND coalesce(updated_at, created_at) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, coalesce(updated_at, created_at) ORDER BY source_row) = 1
)
