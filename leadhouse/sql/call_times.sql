call_times AS (
    -- The category of each call-time text.
    SELECT wish, CASE
        WHEN regexp_matches(phrase, 'any|all day|all time|أي وقت|اي وقت') THEN 'ANYTIME'
        WHEN regexp_matches(phrase, '(8|9|10)[\t-\r\x1c-\x1f\x85\p{Z}]*[^\n]*[456][\t-\r\x1c-\x1f\x85\p{Z}]*pm')
            THEN 'WORKING_HOURS'
        WHEN regexp_matches(phrase, 'morning|am|before noon|صباح') THEN 'MORNING'
        WHEN regexp_matches(phrase, 'evening|pm|after|مساء') THEN 'EVENING'
        WHEN regexp_matches(phrase, 'mail|\A[^\p{L}\p{Nl}\p{No}_]+\z') THEN 'NA - ' || wish
        ELSE 'NA' END AS category
    FROM (
        SELECT DISTINCT best_time_to_call AS wish,
            regexp_replace(lower(wish), '\A[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g') AS phrase
        FROM raw_leads
    )
)
