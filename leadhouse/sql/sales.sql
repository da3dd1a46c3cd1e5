sales AS (
    -- The last imported row of each sale, with its three amounts as they count in sums.
    SELECT *,
        coalesce(TRY_CAST(trunc(unit_value) AS INTEGER), 0) AS price,
        coalesce(TRY_CAST(trunc(expected_value) AS INTEGER), 0) AS expected,
        coalesce(TRY_CAST(trunc(actual_value) AS INTEGER), 0) AS actual
    FROM raw_sales AS source_row
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY imported_on DESC, source_row) = 1
)
