WITH ${leads},
${sales},
followed AS (
    SELECT date_trunc('month', created_at)::DATE AS cohort_month, unnest(range(13))::INTEGER AS months_after,
        (SELECT min(date_of_reservation) FROM sales WHERE lead_id = leads.id AND date_of_reservation >= created_at::DATE)
            AS converted_at
    FROM leads
)
SELECT cohort_month, months_after, count(*) AS cohort_size,
    count(*) FILTER (converted_at < cohort_month + to_months(months_after + 1)) AS converted,
    converted / cohort_size AS conversion
FROM followed
WHERE cohort_month + to_months(months_after) <= '2022-12-01'
GROUP BY cohort_month, months_after
