WITH texts AS MATERIALIZED (
    SELECT doc_id, body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps (step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, body, words, lines, len(words) AS n_words,
        length(regexp_replace(body, '[ \t-\r]+', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words
    FROM texts
    LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR n_repeat_words > 0.5 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND n_symbols <= 0.1 * n_words
        AND n_dup_lines <= greatest(2, 0.3 * len(lines))
        AND len([word FOR word IN words IF regexp_matches(word, '\pL')]) >= 0.8 * n_words
        AND len(regexp_extract_all(body, '[A-Z]')) <= 0.5 * word_chars
        AND len([line FOR line IN lines IF regexp_matches(line, '^[ \t-\r]*[-*•‣◦]')]) <= 0.9 * len(lines)
        AND len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t-\r]*$')]) <= 0.3 * len(lines)
        AND NOT contains(lower(body), 'lorem ipsum') AS kept
FROM measured
