WITH sites (site_verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
written AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
unescaped AS (
    SELECT *, regexp_replace(host, '(?s)^.*@', '') AS server, '/' || coalesce(TRY(url_decode(path)), path) AS steps
    FROM written
),
canonical AS (
    SELECT *, lower(regexp_replace(coalesce(TRY(url_decode(server)), server), '\.?(:[0-9]*)?$', '')) AS bare_host,
        list_reduce(
            string_split(lower(steps), '/'),
            lambda walked, step: CASE
                WHEN step = '..' THEN regexp_replace(walked, '/[^/]*$', '')
                WHEN step IN ('', '.') THEN walked
                ELSE walked || '/' || step
            END
        ) || if(regexp_matches(steps, '/\.?\.?$'), '/', '') AS plain_path
    FROM unescaped
)
SELECT page_id, host, path, site || prefix AS rule,
    CASE
        WHEN site IS NOT NULL THEN site_verdict
        WHEN regexp_matches(bare_host, '(^|[.-])(casino|bets|betting|poker|adult|porn|xxx|pills|viagra|spam|ads)[.-]')
            OR regexp_full_match(plain_path, '(?s)/((wp-admin|cgi-bin)/.*|wp-login\.php|login|cart|.*\.(exe|apk|torrent))')
            THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM canonical
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
