WITH active AS MATERIALIZED (FROM {{rows company_overview}} WHERE is_empresa_ativa),
cities AS (
    SELECT regiao, uf, municipio_nome, is_capital, list(setor_economico) AS practised
    FROM active GROUP BY ALL
),
sectors AS (
    SELECT setor_economico, count(*) / sum(count(*)) OVER () AS share
    FROM active GROUP BY setor_economico
)
SELECT
    regiao, uf, municipio_nome, is_capital, setor_economico,
    len([s FOR s IN practised IF s IS NOT DISTINCT FROM setor_economico]) AS total_empresas,
    len(practised) * share AS empresas_esperadas,
    total_empresas / empresas_esperadas AS quociente_locacional
FROM cities, sectors
