SELECT developer_id, name FROM developers
UNION ALL
SELECT id, 'Developer ' || id
FROM unnest([8, 33, 87, 65, 64, 16]) AS seeds (id)
WHERE id NOT IN (SELECT developer_id FROM developers)
