WITH ${sales},
plans AS (
    SELECT *, greatest(round(years * 12), 1)::INTEGER AS n
    FROM (SELECT *, if(NOT isnan(years_of_payment), years_of_payment, 0) AS years FROM sales)
    WHERE price > 0 AND date_of_contraction IS NOT NULL AND years >= 0 AND years < 999.95
)
SELECT (date_trunc('month', date_of_contraction) + to_months(k::INTEGER))::DATE AS due_month, sale_category,
    count(*) AS instalments, sum(price // n + if(k = n, price % n, 0))::BIGINT AS amount_due
FROM (SELECT *, unnest(generate_series(1, n)) AS k FROM plans)
GROUP BY ALL
