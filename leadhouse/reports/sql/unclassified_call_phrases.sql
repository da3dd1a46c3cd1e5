WITH phrases AS (
    SELECT id, regexp_replace(
        lower(best_time_to_call), '\A[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g'
    ) AS phrase
    FROM raw_leads
    WHERE id IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY count(DISTINCT id) DESC, phrase))::INTEGER AS place, phrase,
    count(DISTINCT id) AS lead_count
FROM phrases
WHERE regexp_matches(phrase, '[\p{L}\p{Nl}\p{No}_]') AND NOT regexp_matches(
    phrase, 'any|all day|all time|أي وقت|اي وقت|morning|am|before noon|صباح|evening|pm|after|مساء|mail'
)
GROUP BY phrase
QUALIFY place <= 100
