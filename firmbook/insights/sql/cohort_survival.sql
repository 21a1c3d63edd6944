WITH anniversaries AS (
    SELECT *, unnest([1, 3, 5, 10]) AS horizon_years
    FROM (SELECT DISTINCT * FROM {{rows stage_establishments}})
    WHERE tipo_estabelecimento = 'MATRIZ'
)
SELECT
    year(data_inicio_atividade)::INTEGER AS cohort, setor_economico, horizon_years,
    count(*) AS observed,
    count(*) FILTER (
        situacao_cadastral_desc != 'BAIXADA' OR data_situacao_cadastral IS NULL
        OR data_situacao_cadastral >= data_inicio_atividade + to_years(horizon_years)
    ) AS survived,
    survived / observed AS survival_rate
FROM anniversaries
LEFT JOIN {{rows stage_activities}} ON cnae_codigo = cnae_principal_codigo
WHERE year(data_inicio_atividade) + horizon_years < 2026
GROUP BY 1, 2, 3
