leads AS (
    -- The last updated row of each lead. A row as a whole sorts in column order, nulls last.
    SELECT *, TRY_CAST(trunc(budget) AS INTEGER) AS whole_budget
    FROM raw_leads AS source_row
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, source_row) = 1
)
