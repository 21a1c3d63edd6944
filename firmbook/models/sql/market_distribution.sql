WITH profiles AS (
    SELECT
        regiao, uf, municipio_nome, is_capital, setor_economico,
        count(*) AS total_empresas,
        count(*) AS empresas_ativas,
        count(*) FILTER (porte_empresa_desc = 'MICRO_EMPRESA') AS micro_empresas,
        count(*) FILTER (porte_empresa_desc = 'PEQUENA_EMPRESA') AS pequenas_empresas,
        count(*) FILTER (porte_empresa_desc = 'DEMAIS_EMPRESAS') AS demais_empresas,
        count(*) FILTER (is_tech_sector) AS empresas_tech,
        {{round2 100 * empresas_tech / total_empresas}} AS percentual_tech,
        count(*) FILTER (is_capital_significativo) AS empresas_capital_alto,
        sum(capital_social_valor)::DECIMAL(28, 2) AS capital_social_total,
        capital_social_total::DOUBLE / count(capital_social_valor) AS capital_social_medio,
        quantile_cont(capital_social_valor::DOUBLE, 0.5) AS capital_social_mediano,
        avg(anos_funcionamento) AS media_anos_funcionamento,
        count(*) FILTER (anos_funcionamento >= 5) AS empresas_consolidadas,
        count(*) FILTER (regime_tributario_atual = 'SIMPLES_ATIVO') AS empresas_simples,
        count(*) FILTER (regime_tributario_atual = 'MEI_ATIVO') AS empresas_mei,
        count(*) FILTER (regime_tributario_atual = 'REGIME_NORMAL') AS empresas_regime_normal,
        count(nullif(email_clean, '')) AS empresas_com_email,
        count(nullif(telefone1_formatado, '')) AS empresas_com_telefone
    FROM {{rows company_overview}}
    WHERE is_empresa_ativa
    GROUP BY 1, 2, 3, 4, 5
)
SELECT profiles.*, indice_concentracao
FROM profiles
JOIN {{rows market_concentration}} city
    ON city.regiao IS NOT DISTINCT FROM profiles.regiao
    AND city.uf IS NOT DISTINCT FROM profiles.uf
    AND city.municipio_nome IS NOT DISTINCT FROM profiles.municipio_nome
    AND city.is_capital IS NOT DISTINCT FROM profiles.is_capital
WHERE profiles.total_empresas >= 10
