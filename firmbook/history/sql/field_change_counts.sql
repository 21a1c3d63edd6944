WITH cells AS (
    FROM {{rows monthly_snapshots}}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (mes, cnpj, recebido_em))))
)
SELECT
    later.mes,
    later.column_name,
    count(*) AS compared,
    count(*) FILTER ({{shown earlier.value}} != {{shown later.value}}) AS changed,
    count(*) FILTER (earlier.value IS DISTINCT FROM later.value) - changed AS cosmetic
FROM cells later
JOIN {{rows snapshot_months}} USING (mes)
JOIN cells earlier
    ON earlier.mes = previous_mes AND earlier.cnpj = later.cnpj
    AND earlier.column_name = later.column_name
GROUP BY 1, 2
