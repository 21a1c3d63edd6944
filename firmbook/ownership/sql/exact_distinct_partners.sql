SELECT
    ['market', 'state', NULL, 'country'][grouping(uf, setor_economico) + 1] AS level,
    uf, setor_economico,
    count(DISTINCT (documento, nome)) AS partners
FROM {{rows company_overview}}
JOIN {{rows partner_seats}} USING (cnpj_basico)
WHERE is_empresa_ativa
GROUP BY ROLLUP (uf, setor_economico)
