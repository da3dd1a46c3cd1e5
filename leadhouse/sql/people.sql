details AS (
    SELECT customer_id,
        right(regexp_replace(translate(phone_number, '٠١٢٣٤٥٦٧٨٩', '0123456789'), '[^0-9]', '', 'g'), 10) AS phone,
        trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS name,
        trim(regexp_replace(lower(address), ' +', ' ', 'g'), ' ') AS address
    FROM raw_customers
    WHERE customer_id IS NOT NULL
),
spokes (a, b) AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY phone)
    FROM details
    WHERE length(phone) = 10 AND phone != '0000000000'
    UNION ALL
    SELECT customer_id, min(customer_id) OVER (PARTITION BY name, address)
    FROM details
    WHERE name != '' AND address != ''
),
links AS MATERIALIZED (SELECT DISTINCT unnest([a, b]) AS a, unnest([b, a]) AS b FROM spokes),
reached (person_id, customer_id) AS (
    -- Only an id without a lower neighbour can be the lowest of its cluster.
    SELECT customer_id, customer_id FROM details WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT person_id, b FROM reached JOIN links ON a = customer_id
),
people AS (SELECT customer_id, min(person_id) AS person_id FROM reached GROUP BY customer_id)
