WITH sectors AS (
    SELECT regiao, uf, municipio_nome, is_capital, setor_economico, count(*) AS size
    FROM {{rows company_overview}}
    WHERE is_empresa_ativa
    GROUP BY ALL
),
shares AS (
    SELECT *, 100 * size / sum(size) OVER (PARTITION BY regiao, uf, municipio_nome, is_capital)
        AS share
    FROM sectors
)
SELECT
    regiao, uf, municipio_nome, is_capital,
    sum(size)::BIGINT AS total_empresas,
    count(*) AS setores,
    {{round2 sum(share * share)}} AS indice_concentracao,
    100 * sum(size) / (SELECT sum(size) FROM sectors) AS participacao_nacional
FROM shares
GROUP BY regiao, uf, municipio_nome, is_capital
