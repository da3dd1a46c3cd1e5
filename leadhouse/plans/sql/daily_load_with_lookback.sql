WITH RECURSIVE runs (run_no, through) AS (VALUES (1, DATE '2022-12-01'), (2, '2022-12-16'), (3, 'infinity')),
${lead_loads},
${sale_rows},
sound_rows AS MATERIALIZED (
    -- Both sources alike: the moments that are held against the marks, and the order within a batch.
    SELECT 'fct_leads' AS table_name, id, row_no, imported_on, updated_at AS first_clock, created_at AS second_clock,
        updated_at AS first_mark, row_no AS place, coalesce(compound_id, 0) AS compound_id,
        coalesce(TRY_CAST(trunc(budget) AS INTEGER), 0) AS amount, status_name, updated_at,
        NULL::INTEGER AS date_of_contraction_id
    FROM lead_rows
    WHERE valid
    UNION ALL
    SELECT 'fct_sales', id, row_no, imported_on, date_of_reservation, NULL, date_of_reservation::DATE,
        row_number() OVER (ORDER BY imported_on DESC, row_no), fact.compound_id, fact.unit_value, NULL, NULL,
        fact.date_of_contraction_id
    FROM sale_rows
    WHERE valid
),
stored (run_no, table_name, id, row_no) AS (
    -- A row without id keeps the recursion going while no fact is stored.
    SELECT 0, unnest(['fct_leads', 'fct_sales']), NULL::BIGINT, NULL::BIGINT
    UNION ALL
    SELECT run_no, table_name, id, row_no
    FROM (
        SELECT run_no + 1 AS run_no, table_name, id, row_no, updated_at, 0 AS place
        FROM stored
        LEFT JOIN sound_rows USING (table_name, id, row_no)
        UNION ALL
        SELECT run_no, table_name, id, row_no, updated_at, place
        FROM (
            SELECT table_name, max(run_no) + 1 AS run_no,
                greatest(max(first_mark) - INTERVAL 14 DAYS, '1900-01-01') AS first_limit,
                greatest(max(second_clock) - INTERVAL 14 DAYS, '1900-01-01') AS second_limit
            FROM stored
            LEFT JOIN sound_rows USING (table_name, id, row_no)
            GROUP BY table_name
        )
        JOIN runs USING (run_no)
        JOIN sound_rows USING (table_name)
        WHERE imported_on <= through AND (first_clock > first_limit OR second_clock > second_limit)
    )
    WHERE run_no IN (SELECT run_no FROM runs)
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY updated_at DESC NULLS LAST, place) = 1
)
SELECT table_name, id, compound_id, amount, status_name, updated_at, date_of_contraction_id
FROM stored
JOIN sound_rows USING (table_name, id, row_no)
WHERE run_no = 3
