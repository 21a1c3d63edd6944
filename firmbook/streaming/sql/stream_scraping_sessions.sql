WITH gaps AS (
    SELECT
        *,
        requested_at - lag(requested_at) OVER (PARTITION BY client_id ORDER BY requested_at) AS gap,
        {{digits key_text}} AS digits
    FROM (SELECT DISTINCT * FROM key_lookups)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY client_id ORDER BY requested_at)
            AS session_no
    FROM gaps
)
SELECT
    client_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
    count(*) AS requests,
    count(DISTINCT digits) FILTER (length(digits) = 14) AS distinct_keys,
    distinct_keys >= 100 AS is_scraping
FROM numbered
GROUP BY client_id, session_no
