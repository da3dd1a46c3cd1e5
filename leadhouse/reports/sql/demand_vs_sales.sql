WITH ${leads},
${sales},
asked AS (
    SELECT coalesce(compound_id, 0) AS compound_id, count(*) AS n,
        avg(whole_budget) FILTER (whole_budget > 0) AS mean_budget
    FROM leads
    GROUP BY 1
),
sold AS (
    SELECT coalesce(compound_id, 0) AS compound_id, count(*) AS n, avg(price) FILTER (price > 0) AS mean_price
    FROM sales
    GROUP BY 1
)
SELECT compound_id, name AS compound_name, coalesce(asked.n, 0) AS lead_count, coalesce(sold.n, 0) AS sale_count,
    mean_budget, mean_price, sale_count / asked.n AS sales_per_lead
FROM compounds
FULL JOIN asked USING (compound_id)
FULL JOIN sold USING (compound_id)
