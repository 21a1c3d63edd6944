WITH active AS (FROM {{rows stage_establishments}} WHERE situacao_cadastral_desc = 'ATIVA'),
listed AS (
    SELECT cnpj_completo, cnae_principal_codigo AS code, true AS is_primary FROM active
    UNION ALL SELECT cnpj_completo, unnest(split(cnaes_secundarios, ',')), false FROM active
)
SELECT cnpj_completo, cnae_codigo, max(is_primary) AS is_primary
FROM listed
JOIN {{rows stage_activities}} ON cnae_codigo = trim(code, ' ')
GROUP BY ALL
