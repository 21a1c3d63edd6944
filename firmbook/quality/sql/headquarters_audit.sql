SELECT
    cnpj_basico,
    count(DISTINCT cnpj_completo) FILTER (tipo_estabelecimento = 'MATRIZ') AS headquarters,
    count(DISTINCT cnpj_completo) FILTER (
        tipo_estabelecimento = 'MATRIZ' AND situacao_cadastral_desc IN ('ATIVA', 'SUSPENSA')
    ) AS open_headquarters,
    count(DISTINCT cnpj_completo) FILTER (
        tipo_estabelecimento = 'FILIAL' AND situacao_cadastral_desc = 'ATIVA'
    ) AS active_branches,
    CASE headquarters
        WHEN 0 THEN 'no_headquarters' WHEN 1 THEN 'only_branches_active' ELSE 'several_headquarters'
    END AS finding
FROM {{rows stage_establishments}}
FULL JOIN (SELECT DISTINCT cnpj_basico FROM {{rows stage_companies}}) USING (cnpj_basico)
GROUP BY cnpj_basico
HAVING headquarters != 1 OR (open_headquarters = 0 AND active_branches > 0)
