SELECT
    cnae_codigo, setor_economico,
    count(*) FILTER (is_primary) AS as_primary,
    count(*) FILTER (NOT is_primary) AS as_secondary,
    count(DISTINCT cnpj_completo[:8]) AS companies
FROM {{rows stage_activities}}
LEFT JOIN {{rows practised_activities}} USING (cnae_codigo)
GROUP BY ALL
