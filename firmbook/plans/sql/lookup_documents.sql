WITH asked AS (
    SELECT {{digits key_text}} AS cnpj, count(DISTINCT request_id) AS requests
    FROM key_lookups
    WHERE length(cnpj) = 14
    GROUP BY cnpj
)
SELECT cnpj, requests, json IS NOT NULL AS found, json
FROM asked
LEFT JOIN {{rows json_documents}} USING (cnpj)
