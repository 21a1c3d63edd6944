SELECT
    year(data_inicio_atividade)::INTEGER AS ano_fundacao, 1 AS quarter_atual,
    regiao, uf, setor_economico, porte_empresa_desc, regime_tributario_atual,
    count(*) AS total_empresas,
    count(*) FILTER (is_empresa_ativa) AS empresas_ativas,
    sum(capital_social_valor)::DECIMAL(28, 2) AS capital_total,
    avg(capital_social_valor) AS capital_medio,
    count(*) FILTER (is_tech_sector) AS empresas_tech,
    count(email_clean) AS empresas_com_email,
    avg(anos_funcionamento) AS media_anos_funcionamento,
    count(capital_social_valor) AS known_capitals
FROM {{rows company_overview}}
WHERE year(data_inicio_atividade) >= 2015
GROUP BY ALL
