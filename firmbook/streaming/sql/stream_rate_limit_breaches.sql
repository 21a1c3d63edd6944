SELECT
    client_id, date_trunc('second', requested_at) AS second_start,
    count(DISTINCT request_id) AS requests, requests - 50 AS over_limit
FROM key_lookups
GROUP BY 1, 2
HAVING requests > 50
