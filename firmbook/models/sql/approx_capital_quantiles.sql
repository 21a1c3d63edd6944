SELECT
    uf, setor_economico,
    count(*) AS companies,
    quantile_disc(capital_social_valor, 0.25) AS p25,
    quantile_disc(capital_social_valor, 0.5) AS p50,
    quantile_disc(capital_social_valor, 0.9) AS p90,
    quantile_disc(capital_social_valor, 0.99) AS p99
FROM {{rows company_overview}}
WHERE is_empresa_ativa AND capital_social_valor IS NOT NULL
GROUP BY ALL
