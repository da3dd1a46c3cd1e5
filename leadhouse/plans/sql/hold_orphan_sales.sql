WITH RECURSIVE runs (run_no, through) AS (
    VALUES (1, DATE '2021-06-01'), (2, '2021-12-01'), (3, '2022-06-01'), (4, '2022-12-01'), (5, 'infinity')
),
${lead_loads},
${sale_rows},
lead_arrivals AS (SELECT id AS lead_id, min(imported_on) AS known_from FROM lead_rows WHERE valid GROUP BY id),
latest AS (
    -- Each sale's latest row as of each batch, and whether its lead is stored by then.
    SELECT run_no, id, lead_id, fact.unit_value, coalesce(known_from <= through, false) AS has_lead
    FROM runs
    JOIN sale_rows ON valid AND imported_on <= through
    LEFT JOIN lead_arrivals USING (lead_id)
    QUALIFY row_number() OVER (PARTITION BY run_no, id ORDER BY imported_on DESC, row_no) = 1
),
fates AS (
    SELECT id, min(run_no) AS arrived_batch, min(run_no) FILTER (has_lead) AS loaded_batch FROM latest GROUP BY id
)
SELECT id AS sale_id, lead_id, unit_value, arrived_batch, loaded_batch
FROM fates
JOIN latest USING (id)
WHERE run_no = coalesce(loaded_batch, 5)
