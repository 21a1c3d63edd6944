SELECT
    regiao, uf, setor_economico,
    count(*) AS total_empresas_ativas,
    count(*) FILTER (porte_empresa_desc IN ('PEQUENA_EMPRESA', 'DEMAIS_EMPRESAS'))
        AS empresas_qualificadas,
    {{round2 sum(capital_social_valor) / 1e6}} AS capital_total_milhoes,
    {{round2 avg(capital_social_valor)::VARCHAR}} AS capital_medio,
    count(*) FILTER (is_tech_sector) AS empresas_tech,
    {{round2 100 * empresas_tech / count(*)}} AS penetracao_tech,
    count(email_clean) AS empresas_com_contato,
    {{round2 100 * empresas_com_contato / count(*)}} AS percentual_contatavel,
    {{round1 avg(anos_funcionamento)}} AS maturidade_media_anos,
    count(*) FILTER (anos_funcionamento BETWEEN 2 AND 10) AS empresas_crescimento,
    {{round2 count(*) / nullif(count(DISTINCT municipio_nome), 0)}} AS densidade_competitiva,
    avg(capital_social_valor) AS mean_capital,
    avg(anos_funcionamento) AS mean_age
FROM {{rows company_overview}}
WHERE is_empresa_ativa
GROUP BY 1, 2, 3
