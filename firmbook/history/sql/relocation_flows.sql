WITH places AS (
    SELECT cnpj, mes, previous_mes, {{integer codigo_municipio}} AS city
    FROM {{rows monthly_snapshots}}
    JOIN {{rows snapshot_months}} USING (mes)
)
SELECT
    later.mes, earlier.city AS from_municipio, later.city AS to_municipio,
    count(*) AS establishments
FROM places later
JOIN places earlier ON earlier.cnpj = later.cnpj AND earlier.mes = later.previous_mes
WHERE earlier.city != later.city
GROUP BY ALL
