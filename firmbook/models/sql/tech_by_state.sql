SELECT
    uf,
    count(*) AS total_empresas,
    count(*) FILTER (is_tech_sector) AS empresas_tech,
    {{round2 100 * empresas_tech / total_empresas}} AS percentual_tech,
    avg(capital_social_valor) AS capital_medio
FROM {{rows company_dimension}}
WHERE is_empresa_ativa
GROUP BY uf
HAVING total_empresas >= 1000
