csv_fields AS (
    -- The unquoted fields of every line, and the type that each should have.
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_quoted,
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM (
        -- Integer, string, double, boolean and timestamp, by first letter.
        SELECT *, 'fct_leads' AS table_name, 'iiiiiiisdbbbbbisssssstttt' AS types FROM lead_csv
        UNION ALL
        SELECT *, 'fct_sales', 'iittisddddssii' FROM sale_csv
    )
    WHERE line_no != 1 AND line_text != ''
),
csv_lines AS MATERIALIZED (
    -- The fields of an accepted line, or the text of a rejected one.
    SELECT table_name, file_name, if(accepted, NULL, line_text) AS rejected_line, if(accepted, fields, NULL) AS f
    FROM (
        SELECT *, well_quoted AND len(fields) = length(types) AND list_bool_and([
            fields[i] IS NULL OR CASE types[i]
                WHEN 'i' THEN regexp_full_match(fields[i], '-?\d+') AND TRY_CAST(fields[i] AS BIGINT) IS NOT NULL
                WHEN 'd' THEN regexp_full_match(fields[i], '-?\d+(\.\d+)?|NaN')
                WHEN 'b' THEN lower(fields[i]) IN ('t', 'true', '1', 'f', 'false', '0')
                WHEN 't' THEN try_strptime(fields[i][:10], '%Y-%m-%d') IS NOT NULL AND fields[i] >= '0001'
                    AND regexp_full_match(fields[i], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                ELSE true END
            FOR i IN range(1, length(types) + 1)
        ]) AS accepted
        FROM csv_fields
    )
)
