WITH ${leads},
${sales},
banded AS (
    SELECT whole_budget, (1 + 10 * (rank() OVER (ORDER BY whole_budget) - 1) // count(*) OVER ())::INTEGER AS decile,
        (SELECT sum(price) FROM sales WHERE lead_id = leads.id) AS bought
    FROM leads
    WHERE whole_budget > 0
)
SELECT decile, count(*) AS lead_count, min(whole_budget) AS min_budget, max(whole_budget) AS max_budget,
    count(bought) AS converted, count(*) FILTER (bought > whole_budget) AS over_budget,
    coalesce(sum(bought), 0)::BIGINT AS unit_value
FROM banded
GROUP BY decile
