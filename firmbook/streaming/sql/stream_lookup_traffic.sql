SELECT
    time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (cache_hit) AS cache_hits,
    avg(response_ms) AS mean_ms,
    max(response_ms) AS max_ms
FROM (SELECT DISTINCT * FROM key_lookups)
GROUP BY ALL
