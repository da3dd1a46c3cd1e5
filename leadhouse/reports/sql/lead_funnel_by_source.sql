WITH ${leads},
${sales}
SELECT date_trunc('month', created_at)::DATE AS created_month, trim(lower(lead_source), ' ') AS lead_source,
    count(*) AS lead_count, count(date_of_last_contact) AS contacted, count(*) FILTER (meeting_flag > 0) AS met,
    count(*) FILTER (id IN (SELECT lead_id FROM sales)) AS reserved,
    count(*) FILTER (id IN (SELECT lead_id FROM sales WHERE date_of_contraction IS NOT NULL)) AS signed,
    count(*) FILTER (id IN (SELECT lead_id FROM sales)) / count(*) AS conversion
FROM leads
GROUP BY 1, 2
