WITH filled AS (
    SELECT * REPLACE (
        if(NOT isnan(unit_value), unit_value, 0) AS unit_value,
        if(NOT isnan(expected_value), expected_value, 0) AS expected_value,
        if(NOT isnan(actual_value), actual_value, 0) AS actual_value,
        if(NOT isnan(years_of_payment), years_of_payment, 0) AS years_of_payment
    )
    FROM raw_sales
)
SELECT id AS sale_id, lead_id, date_of_reservation, date_of_contraction, property_type_id, unit_location,
    trunc(unit_value)::BIGINT AS unit_value, trunc(expected_value)::BIGINT AS expected_value,
    trunc(actual_value)::BIGINT AS actual_value, years_of_payment, sale_category, property_type,
    coalesce(area_id, 0) AS area_id, coalesce(compound_id, 0) AS compound_id
FROM filled
WHERE property_type_id IS NOT NULL
    AND least(unit_value, expected_value, actual_value) >= -(2 ** 63)
    AND greatest(unit_value, expected_value, actual_value) < 2 ** 63
