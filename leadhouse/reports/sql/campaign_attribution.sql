WITH ${leads},
${sales},
touches AS (
    SELECT touch.campaign, price, count(*) OVER (PARTITION BY sales.id) AS n,
        row_number() OVER (PARTITION BY sales.id ORDER BY touch.created_at, touch.id) AS k
    FROM sales
    JOIN leads AS own ON own.id = lead_id
    JOIN leads AS touch ON touch.customer_id = own.customer_id
    WHERE touch.campaign != ''
        AND touch.created_at BETWEEN date_of_reservation - INTERVAL 90 DAY AND date_of_reservation
)
SELECT campaign, count(*) FILTER (k = 1) AS first_sales, sum(if(k = 1, price, 0))::BIGINT AS first_value,
    count(*) FILTER (k = n) AS last_sales, sum(if(k = n, price, 0))::BIGINT AS last_value,
    fsum(price / n) AS linear_value
FROM touches
GROUP BY campaign
