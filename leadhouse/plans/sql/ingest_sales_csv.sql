WITH ${csv_lines}
SELECT rejected_line, f[1]::BIGINT AS id, f[2]::BIGINT AS lead_id, f[3]::TIMESTAMP AS date_of_reservation,
    f[4]::TIMESTAMP AS date_of_contraction, f[5]::BIGINT AS property_type_id, f[6] AS unit_location,
    f[7]::DOUBLE AS unit_value, f[8]::DOUBLE AS expected_value, f[9]::DOUBLE AS actual_value,
    f[10]::DOUBLE AS years_of_payment, f[11] AS sale_category, f[12] AS property_type,
    f[13]::BIGINT AS area_id, f[14]::BIGINT AS compound_id
FROM csv_lines
WHERE table_name = 'fct_sales'
