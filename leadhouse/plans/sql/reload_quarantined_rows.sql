WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE 'infinity')),
${lead_loads},
${stored_leads},
${sale_rows},
${sale_loads},
corrected_leads AS (
    SELECT r.* EXCLUDE (row_no, valid) REPLACE (coalesce(new_id, r.id) AS id, coalesce(new_budget, budget) AS budget),
        correction_id
    FROM lead_rows AS r
    LEFT JOIN lead_corrections AS c ON c.id IS NOT DISTINCT FROM r.id AND c.imported_on = r.imported_on
        AND c.updated_at IS NOT DISTINCT FROM r.updated_at
    WHERE NOT valid AND greatest(r.updated_at, created_at) > '1900-01-01'
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY correction_id DESC) = 1
),
corrected_sales AS (
    SELECT r.* EXCLUDE (row_no, valid, fact) REPLACE (
            coalesce(new_id, r.id) AS id,
            coalesce(new_lead_id, lead_id) AS lead_id,
            coalesce(new_property_type_id, property_type_id) AS property_type_id,
            coalesce(new_unit_value, unit_value) AS unit_value,
            coalesce(new_expected_value, expected_value) AS expected_value,
            coalesce(new_actual_value, actual_value) AS actual_value,
            coalesce(new_years_of_payment, years_of_payment) AS years_of_payment
        ),
        correction_id
    FROM sale_rows AS r
    LEFT JOIN sale_corrections AS c ON c.id IS NOT DISTINCT FROM r.id AND c.imported_on = r.imported_on
        AND c.date_of_reservation IS NOT DISTINCT FROM r.date_of_reservation
    WHERE NOT valid AND r.date_of_reservation > '1900-01-01'
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY correction_id DESC) = 1
),
judged AS (
    SELECT *, nullif(array_to_string([name FOR name IN faults IF name IS NOT NULL], ','), '') AS refused_columns
    FROM (
        SELECT 'raw_leads' AS table_name, id, imported_on, correction_id, updated_at, budget AS value,
            row_number() OVER (ORDER BY updated_at DESC NULLS LAST, source_row) AS place,
            [
                if(id IS NULL, 'id', NULL),
                if(NOT isnan(budget) AND TRY_CAST(trunc(budget) AS INTEGER) IS NULL, 'budget', NULL)
            ] AS faults
        FROM corrected_leads AS source_row
        UNION ALL
        SELECT 'raw_sales', id, imported_on, correction_id, NULL, unit_value,
            row_number() OVER (ORDER BY imported_on DESC, source_row),
            [
                if(id IS NULL, 'id', NULL),
                if(lead_id IS NULL, 'lead_id', NULL),
                if(property_type_id IS NULL, 'property_type_id', NULL),
                if(NOT isnan(unit_value) AND TRY_CAST(trunc(unit_value) AS INT) IS NULL, 'unit_value', NULL),
                if(NOT isnan(expected_value) AND TRY_CAST(trunc(expected_value) AS INT) IS NULL, 'expected_value', NULL),
                if(NOT isnan(actual_value) AND TRY_CAST(trunc(actual_value) AS INT) IS NULL, 'actual_value', NULL),
                if(NOT isnan(years_of_payment) AND abs(years_of_payment) >= 999.95, 'years_of_payment', NULL)
            ]
        FROM corrected_sales AS source_row
    )
),
contenders AS (
    -- What is stored comes first, so that it wins a tie.
    SELECT 'raw_leads' AS table_name, id, updated_at, amount, 0 AS place FROM stored_leads
    UNION ALL
    SELECT 'raw_sales', id, NULL, fact.unit_value, 0 FROM sale_facts JOIN sale_rows USING (id, row_no)
    UNION ALL
    SELECT table_name, id, updated_at, coalesce(TRY_CAST(trunc(value) AS INTEGER), 0), place
    FROM judged
    WHERE refused_columns IS NULL
),
fates AS (
    SELECT table_name, id, amount,
        CASE WHEN place = 0 THEN 'unchanged' WHEN min(place) OVER same_id = 0 THEN 'overwritten' ELSE 'inserted' END AS fate
    FROM contenders
    WINDOW same_id AS (PARTITION BY table_name, id)
    QUALIFY row_number() OVER (same_id ORDER BY updated_at DESC NULLS LAST, place) = 1
)
SELECT table_name, id, imported_on, correction_id, refused_columns,
    if(refused_columns IS NULL, fate, 'refused') AS outcome, amount AS stored_amount
FROM judged
LEFT JOIN fates USING (table_name, id)
