WITH RECURSIVE ${leads},
steps AS MATERIALIZED (
    SELECT lag(compound_id) OVER (PARTITION BY customer_id ORDER BY created_at, id) AS origin, compound_id
    FROM leads
    WHERE customer_id IS NOT NULL AND compound_id IS NOT NULL AND created_at IS NOT NULL
),
moves AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY origin) AS share FROM steps WHERE origin != compound_id
),
nodes AS MATERIALIZED (
    SELECT compound_id, count(*) FILTER (origin != compound_id) AS moves_in, count(*) OVER () AS n,
        compound_id NOT IN (SELECT origin FROM moves) AS is_dead_end
    FROM steps
    GROUP BY compound_id
),
scores (iteration, compound_id, score) AS (
    SELECT 0, compound_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, compound_id,
        0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM scores
    JOIN nodes USING (compound_id)
    LEFT JOIN (
        SELECT moves.compound_id, sum(share * score) AS inflow
        FROM moves
        JOIN scores ON scores.compound_id = origin
        GROUP BY 1
    ) USING (compound_id)
    WHERE iteration < 20
)
SELECT compound_id, moves_in, score FROM scores JOIN nodes USING (compound_id) WHERE iteration = 20
