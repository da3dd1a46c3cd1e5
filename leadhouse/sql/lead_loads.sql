lead_rows AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY updated_at DESC NULLS LAST, source_row) AS row_no,
        id IS NOT NULL AND (isnan(budget) OR trunc(budget) BETWEEN -2147483648 AND 2147483647) IS NOT FALSE AS valid
    FROM raw_leads AS source_row
),
lead_facts (run_no, id, row_no, updated_at, created_at) AS (
    -- The source row stored for each lead after each of the runs(run_no, through).
    -- A row without id keeps the recursion going while no lead is stored.
    SELECT 0, NULL::BIGINT, NULL::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP
    UNION ALL
    SELECT run_no, id, row_no, updated_at, created_at
    FROM (
        SELECT run_no + 1 AS run_no, id, row_no, updated_at, created_at, true AS was_stored FROM lead_facts
        UNION ALL
        SELECT run_no, id, row_no, updated_at, created_at, false
        FROM (
            SELECT max(run_no) + 1 AS run_no, coalesce(max(updated_at), '1900-01-01') AS updated_mark,
                coalesce(max(created_at), '1900-01-01') AS created_mark
            FROM lead_facts
        )
        JOIN runs USING (run_no)
        JOIN lead_rows ON imported_on <= through
        WHERE valid AND (updated_at > updated_mark OR created_at > created_mark)
    )
    WHERE run_no IN (SELECT run_no FROM runs)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY was_stored, row_no) = 1
),
lead_marks AS (
    SELECT run_no, count(id) AS total_rows, coalesce(max(updated_at), '1900-01-01') AS updated_mark,
        coalesce(max(created_at), '1900-01-01') AS created_mark
    FROM lead_facts
    GROUP BY run_no
)
