SELECT
    cnpj,
    min(mes) OVER (PARTITION BY cnpj) AS first_mes,
    mes AS last_mes,
    mes < max(mes) OVER () AS gone,
    * EXCLUDE (mes, cnpj, recebido_em)
FROM {{rows monthly_snapshots}}
QUALIFY mes = max(mes) OVER (PARTITION BY cnpj)
