customers AS (
    -- The last imported row of each customer.
    SELECT *
    FROM raw_customers AS source_row
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY imported_on DESC, source_row) = 1
)
