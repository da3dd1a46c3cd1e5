WITH ${sales},
totals AS (
    SELECT date_trunc('quarter', date_of_reservation)::DATE AS reservation_quarter, developer_id,
        developers.name AS developer_name, count(*) AS sale_count, sum(price)::BIGINT AS unit_value
    FROM sales
    LEFT JOIN compounds USING (compound_id)
    LEFT JOIN developers USING (developer_id)
    WHERE date_of_reservation > '1900-01-01'
    GROUP BY ALL
),
shares AS (
    SELECT *, unit_value / nullif(sum(unit_value) OVER (PARTITION BY reservation_quarter), 0) AS share,
        (rank() OVER (PARTITION BY reservation_quarter ORDER BY unit_value DESC))::INTEGER AS value_rank
    FROM totals
)
SELECT this.*, past.share AS previous_share
FROM shares AS this
LEFT JOIN shares AS past ON past.developer_id IS NOT DISTINCT FROM this.developer_id
    AND past.reservation_quarter = this.reservation_quarter - INTERVAL 3 MONTH
