sale_facts (run_no, id, row_no, reserved_on) AS (
    -- The row of sale_rows stored for each sale after each of the runs(run_no, through).
    -- A row without id keeps the recursion going while no sale is stored.
    SELECT 0, NULL::BIGINT, NULL::BIGINT, NULL::DATE
    UNION ALL
    SELECT run_no, id, row_no, reserved_on
    FROM (
        SELECT run_no + 1 AS run_no, id, row_no, reserved_on, NULL::DATE AS imported_on FROM sale_facts
        UNION ALL
        SELECT run_no, id, row_no, date_of_reservation::DATE, imported_on
        FROM (SELECT max(run_no) + 1 AS run_no, coalesce(max(reserved_on), '1900-01-01') AS mark FROM sale_facts)
        JOIN runs USING (run_no)
        JOIN sale_rows ON imported_on <= through
        WHERE valid AND date_of_reservation > mark
    )
    WHERE run_no IN (SELECT run_no FROM runs)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY imported_on DESC NULLS FIRST, row_no) = 1
),
sale_marks AS (
    SELECT run_no, count(id) AS total_rows, coalesce(max(reserved_on), '1900-01-01') AS sales_mark
    FROM sale_facts
    GROUP BY run_no
)
