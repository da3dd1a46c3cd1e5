WITH batches AS (
    SELECT id AS sale_id, imported_on > '2022-12-01' AS is_second, struct_pack(
        lead_id := lead_id,
        date_of_reservation_id := strftime(date_of_reservation, '%Y%m%d')::INTEGER,
        date_of_contraction_id := strftime(date_of_contraction, '%Y%m%d')::INTEGER,
        unit_value := coalesce(TRY_CAST(trunc(unit_value) AS INTEGER), 0),
        actual_value := coalesce(TRY_CAST(trunc(actual_value) AS INTEGER), 0)
    ) AS fact
    FROM raw_sales AS source_row
    WHERE id IS NOT NULL AND lead_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, is_second ORDER BY imported_on DESC, source_row) = 1
)
SELECT sale_id, unnest(first(fact ORDER BY is_second DESC)), CASE
    WHEN bool_and(is_second) THEN 'inserted'
    WHEN count(DISTINCT fact) = 2 THEN 'updated'
    ELSE 'unchanged' END AS merge_action
FROM batches
GROUP BY sale_id
