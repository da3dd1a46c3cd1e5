WITH months AS (
    FROM (
        SELECT date_trunc('month', imported_on)::DATE AS import_month, count(*) AS row_count,
            count(*) - count(*) FILTER (NOT isnan(budget)) AS budget,
            count(*) - count(COLUMNS(* EXCLUDE (budget, imported_on)))
        FROM raw_leads
        GROUP BY import_month
    ) UNPIVOT (missing FOR column_name IN (* EXCLUDE (import_month, row_count)))
)
SELECT this.import_month, this.column_name, this.row_count, this.missing,
    this.missing / this.row_count AS missing_share, sum(past.missing) / sum(past.row_count) AS baseline_share,
    (10 * abs(this.missing * sum(past.row_count) - sum(past.missing) * this.row_count)
        > this.row_count * sum(past.row_count)) IS TRUE AS drifted
FROM months AS this
LEFT JOIN months AS past
    ON past.column_name = this.column_name AND date_diff('month', past.import_month, this.import_month) IN (1, 2, 3)
GROUP BY 1, 2, 3, 4
