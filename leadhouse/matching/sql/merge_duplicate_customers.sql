WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE 'infinity')),
${lead_loads},
${stored_leads},
${people},
versions AS (
    SELECT *, row_number() OVER (ORDER BY imported_on DESC, source_row) AS place,
        regexp_replace(translate(phone_number, '٠١٢٣٤٥٦٧٨٩', '0123456789'), '[^0-9]', '', 'g') AS digits
    FROM raw_customers AS source_row
),
records AS (
    SELECT person_id, count(DISTINCT customer_id) AS id_count,
        arg_min(name, place) FILTER (trim(name, ' ') != '') AS name,
        arg_min(address, place) FILTER (trim(address, ' ') != '') AS address,
        arg_min(phone_number, place) FILTER (length(digits) >= 10 AND right(digits, 10) != '0000000000') AS phone_number,
        arg_min(customer_type, place) FILTER (trim(customer_type, ' ') != '') AS customer_type
    FROM versions
    JOIN people USING (customer_id)
    GROUP BY person_id
),
enquiries AS (
    SELECT person_id, count(*) AS leads, count(*) FILTER (customer_id != person_id) AS moved,
        bool_or(do_not_call) AS refuses
    FROM stored_leads
    JOIN people USING (customer_id)
    GROUP BY person_id
)
SELECT records.*, coalesce(leads, 0) AS lead_count, coalesce(moved, 0) AS moved_leads, refuses IS TRUE AS do_not_call
FROM records
LEFT JOIN enquiries USING (person_id)
