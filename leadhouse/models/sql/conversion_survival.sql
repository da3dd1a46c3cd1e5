WITH ${leads},
${sales},
durations AS (
    SELECT coalesce(lead_type_id, 1) AS lead_type_id, count(sales.id) > 0 AS converts,
        (coalesce(min(date_of_reservation)::DATE, DATE '2022-12-31') - created_at::DATE)::INTEGER AS age_days
    FROM leads
    LEFT JOIN sales ON lead_id = leads.id AND date_of_reservation::DATE BETWEEN created_at::DATE AND '2022-12-31'
    WHERE created_at < '2023-01-01'
    GROUP BY leads.id, leads.lead_type_id, created_at
),
ages AS (
    SELECT lead_type_id, event.age_days, count(*) AS at_risk,
        count(*) FILTER (converts AND durations.age_days = event.age_days) AS conversions
    FROM (SELECT DISTINCT lead_type_id, age_days FROM durations WHERE converts) AS event
    JOIN durations USING (lead_type_id)
    WHERE durations.age_days >= event.age_days
    GROUP BY ALL
)
SELECT *, product(1 - conversions / at_risk) OVER (PARTITION BY lead_type_id ORDER BY age_days) AS survival
FROM ages
