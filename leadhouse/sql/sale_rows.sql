sale_rows AS MATERIALIZED (
    -- Each source row, whether the warehouse accepts it, and the fact that it becomes.
    SELECT *, row_number() OVER (ORDER BY source_row) AS row_no,
        id IS NOT NULL AND lead_id IS NOT NULL AND property_type_id IS NOT NULL
            AND (isnan(unit_value) OR trunc(unit_value) BETWEEN -2147483648 AND 2147483647) IS NOT FALSE
            AND (isnan(expected_value) OR trunc(expected_value) BETWEEN -2147483648 AND 2147483647) IS NOT FALSE
            AND (isnan(actual_value) OR trunc(actual_value) BETWEEN -2147483648 AND 2147483647) IS NOT FALSE
            AND (isnan(years_of_payment) OR abs(years_of_payment) < 999.95) IS NOT FALSE AS valid,
        struct_pack(
            sale_id := id,
            lead_id := lead_id,
            date_of_reservation_id := strftime(date_of_reservation, '%Y%m%d')::INTEGER,
            date_of_contraction_id := strftime(date_of_contraction, '%Y%m%d')::INTEGER,
            property_type_id := property_type_id,
            compound_id := coalesce(compound_id, 0),
            unit_value := coalesce(TRY_CAST(trunc(unit_value) AS INTEGER), 0),
            expected_value := coalesce(TRY_CAST(trunc(expected_value) AS INTEGER), 0),
            actual_value := coalesce(TRY_CAST(trunc(actual_value) AS INTEGER), 0),
            years_of_payment := coalesce(TRY_CAST(years_of_payment::VARCHAR AS DECIMAL(4, 1)), 0.0),
            sale_category := sale_category
        ) AS fact
    FROM raw_sales AS source_row
)
