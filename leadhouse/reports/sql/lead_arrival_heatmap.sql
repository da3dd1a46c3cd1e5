WITH ${leads},
cells AS (
    SELECT method_of_contact, hour_of_day, if(hour(created_at) = hour_of_day, dayofweek(created_at), NULL) AS d
    FROM (SELECT *, unnest(range(24))::INTEGER AS hour_of_day FROM leads WHERE created_at IS NOT NULL)
)
SELECT method_of_contact, hour_of_day, count(*) FILTER (d = 0) AS sunday, count(*) FILTER (d = 1) AS monday,
    count(*) FILTER (d = 2) AS tuesday, count(*) FILTER (d = 3) AS wednesday, count(*) FILTER (d = 4) AS thursday,
    count(*) FILTER (d = 5) AS friday, count(*) FILTER (d = 6) AS saturday
FROM cells
GROUP BY ALL
