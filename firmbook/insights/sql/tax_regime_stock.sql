WITH periods AS (
    SELECT
        cnpj_basico,
        unnest(['SIMPLES', 'MEI']) AS regime,
        unnest([data_opcao_simples, data_opcao_mei]) AS entry,
        unnest([data_exclusao_simples, data_exclusao_mei]) AS exclusion
    FROM {{rows stage_tax_regime}}
),
year_ends AS (
    SELECT
        regime, cnpj_basico, ano,
        bool_or((entry <= day AND (exclusion IS NULL OR day < exclusion)) IS TRUE) AS inside
    FROM periods, (SELECT range::INTEGER AS ano, make_date(range, 12, 31) AS day
        FROM range(2006, 2026))
    GROUP BY ALL
)
SELECT
    regime, ano,
    count(*) FILTER (inside) AS companies,
    count(*) FILTER (inside AND NOT was_inside) AS entered,
    count(*) FILTER (was_inside AND NOT inside) AS exited
FROM (SELECT *, lag(inside) OVER (PARTITION BY regime, cnpj_basico ORDER BY ano) AS was_inside
    FROM year_ends)
WHERE ano >= 2007
GROUP BY ALL
