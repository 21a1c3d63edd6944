WITH asked AS (SELECT DISTINCT {{digits key_text}} AS cnpj FROM key_lookups WHERE length(cnpj) = 14),
standing AS (
    SELECT cnpj, max(mes) AS published_mes, arg_max(json, mes) AS json
    FROM {{rows publish_changes}}
    GROUP BY cnpj
)
SELECT cnpj, json IS NOT NULL AS found, published_mes, json
FROM asked
LEFT JOIN standing USING (cnpj)
