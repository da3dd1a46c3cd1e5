WITH ${sales}
SELECT date_trunc('month', date_of_reservation)::DATE AS reservation_month, compound_id, count(*) AS sale_count,
    count(date_of_contraction) AS signed_count, sum(price)::BIGINT AS unit_value,
    sum(actual)::BIGINT AS actual_value
FROM sales
GROUP BY ALL
