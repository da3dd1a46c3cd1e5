WITH RECURSIVE ${people}
SELECT *, count(*) OVER (PARTITION BY person_id) AS cluster_size
FROM people
