WITH cells_at_each_level AS (
    SELECT
        *,
        unnest(['GERAL', 'REGIONAL', 'SETORIAL']) AS segmento,
        unnest(['BRASIL', regiao, setor_economico]) AS geografia
    FROM {{rows weighted_kpi_cells}}
)
SELECT
    segmento, geografia,
    sum(empresas_ativas)::BIGINT AS total_empresas_ativas,
    {{round2 sum(capital_total) / 1e9}} AS capital_total_bilhoes,
    {{round2 favg(capital_medio)::VARCHAR}} AS capital_medio_nacional,
    {{round2 (sum(capital_total) / sum(known_capitals))::VARCHAR}} AS capital_medio_ponderado,
    sum(empresas_ativas * (ano_fundacao >= 2020)::INTEGER)::BIGINT AS empresas_novas_covid,
    {{round2 100 * empresas_novas_covid / nullif(total_empresas_ativas, 0)}}
        AS percentual_empresas_novas,
    sum(empresas_tech)::BIGINT AS total_empresas_tech,
    {{round2 100 * total_empresas_tech / nullif(total_empresas_ativas, 0)}}
        AS penetracao_tech_nacional,
    sum(empresas_com_email)::BIGINT AS empresas_digitais,
    {{round2 100 * empresas_digitais / nullif(total_empresas_ativas, 0)}} AS maturidade_digital,
    if(segmento = 'REGIONAL', 1, count(DISTINCT regiao)) AS regioes_ativas,
    count(DISTINCT uf) AS estados_ativas,
    if(segmento = 'SETORIAL', 1, count(DISTINCT setor_economico)) AS setores_distintos
FROM cells_at_each_level
GROUP BY segmento, geografia
