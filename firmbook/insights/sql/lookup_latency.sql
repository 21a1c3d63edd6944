SELECT
    timezone('UTC', requested_at)::DATE AS day, cache_hit,
    count(*) AS requests,
    quantile_disc(response_ms, 0.5) AS p50,
    quantile_disc(response_ms, 0.95) AS p95,
    quantile_disc(response_ms, 0.99) AS p99
FROM (SELECT DISTINCT * FROM key_lookups)
WHERE response_ms IS NOT NULL
GROUP BY ALL
