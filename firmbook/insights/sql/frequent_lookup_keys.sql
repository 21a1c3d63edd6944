SELECT {{digits key_text}} AS cnpj, count(DISTINCT request_id) AS requests_estimate
FROM key_lookups
WHERE length(cnpj) = 14
GROUP BY cnpj
QUALIFY requests_estimate >= 0.002 * sum(requests_estimate) OVER ()
