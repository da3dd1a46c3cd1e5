WITH ${csv_lines}
SELECT rejected_line, f[1]::BIGINT AS id, f[2]::BIGINT AS user_id, f[3]::BIGINT AS customer_id,
    f[4]::BIGINT AS compound_id, f[5]::BIGINT AS developer_id, f[6]::BIGINT AS area_id,
    f[7]::BIGINT AS lead_type_id, f[8] AS lead_type, f[9]::DOUBLE AS budget, f[10]::BOOLEAN AS buyer,
    f[11]::BOOLEAN AS seller, f[12]::BOOLEAN AS commercial, f[13]::BOOLEAN AS merged,
    f[14]::BOOLEAN AS do_not_call, f[15]::BIGINT AS meeting_flag, f[16] AS lead_source, f[17] AS campaign,
    f[18] AS method_of_contact, f[19] AS status_name, f[20] AS best_time_to_call, f[21] AS location,
    f[22]::TIMESTAMP AS created_at, f[23]::TIMESTAMP AS updated_at, f[24]::TIMESTAMP AS date_of_last_request,
    f[25]::TIMESTAMP AS date_of_last_contact
FROM csv_lines
WHERE table_name = 'fct_leads'
