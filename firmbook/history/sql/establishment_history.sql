WITH runs AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY mes) - row_number() OVER (
            PARTITION BY cnpj, situacao_cadastral, cnae_principal, codigo_municipio,
                correio_eletronico
            ORDER BY mes
        ) AS run
    FROM {{rows monthly_snapshots}}
    JOIN {{rows snapshot_months}} USING (mes)
)
SELECT
    cnpj,
    row_number() OVER (PARTITION BY cnpj ORDER BY min(mes))::INTEGER AS version_no,
    min(mes) AS valid_from,
    last(next_mes ORDER BY mes) AS valid_to,
    situacao_cadastral, cnae_principal, codigo_municipio, correio_eletronico
FROM runs
GROUP BY cnpj, run, situacao_cadastral, cnae_principal, codigo_municipio, correio_eletronico
