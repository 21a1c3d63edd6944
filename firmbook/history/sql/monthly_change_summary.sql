WITH texts AS MATERIALIZED {{rows monthly_documents}}
SELECT
    mes,
    count(*) FILTER (change = 'new') AS new_keys,
    count(*) FILTER (change = 'changed') AS changed_keys,
    count(later.json) - count(change) AS same_keys,
    count(*) - count(later.json) AS gone_keys,
    count(*) - count(earlier.json) - new_keys AS returned_keys
FROM texts later
FULL JOIN (SELECT cnpj, next_mes AS mes, json FROM texts WHERE next_mes IS NOT NULL) earlier
    USING (cnpj, mes)
LEFT JOIN (SELECT cnpj, mes, change FROM {{rows publish_changes}}) USING (cnpj, mes)
GROUP BY mes
