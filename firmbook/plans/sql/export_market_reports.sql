SELECT
    mart, posicao, segmento, geografia, regiao, uf, municipio_nome, is_capital, setor_economico,
    total_empresas, total_empresas_ativas, empresas_qualificadas, score_oportunidade,
    capital_social_total
FROM (
    SELECT *, 'market_distribution' AS mart, row_number() OVER (
        ORDER BY regiao, uf, total_empresas DESC, municipio_nome, is_capital, setor_economico
    ) AS posicao
    FROM {{rows market_distribution}}
    UNION ALL BY NAME
    SELECT *, 'market_opportunities' AS mart, row_number() OVER (
        ORDER BY score_oportunidade DESC, empresas_qualificadas DESC, regiao, uf, setor_economico
    ) AS posicao
    FROM {{rows market_opportunities}}
    UNION ALL BY NAME
    SELECT *, 'kpi_dashboard' AS mart, row_number() OVER (
        ORDER BY segmento, total_empresas_ativas DESC, geografia
    ) AS posicao
    FROM {{rows kpi_dashboard}}
)
