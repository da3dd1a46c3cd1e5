WITH interests AS (
    SELECT *, count(*) OVER (PARTITION BY compound_id) AS n
    FROM (SELECT DISTINCT customer_id, compound_id FROM raw_leads)
    WHERE customer_id IS NOT NULL AND compound_id IS NOT NULL
)
SELECT a.compound_id AS compound_a, b.compound_id AS compound_b, count(*) AS shared_customers,
    count(*) / (a.n + b.n - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT customer_id) FROM interests) / (a.n * b.n) AS lift
FROM interests AS a
JOIN interests AS b ON a.customer_id = b.customer_id AND a.compound_id < b.compound_id
GROUP BY a.compound_id, b.compound_id, a.n, b.n
HAVING count(*) > 1
