SELECT id AS lead_id, min(created_at) + INTERVAL 48 HOUR AS due_at, min(date_of_last_contact) AS first_contact,
    if(first_contact IS NULL, 'waiting', 'reached_late') AS alert_state
FROM raw_leads
WHERE id IS NOT NULL
GROUP BY id
HAVING due_at < (SELECT max(imported_on) FROM raw_leads WHERE id IS NOT NULL)
    AND (first_contact IS NULL OR first_contact > due_at)
