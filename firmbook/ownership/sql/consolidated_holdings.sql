WITH held AS {{rows ultimate_owners}},
members AS (FROM held UNION SELECT ultimate_owner, ultimate_owner, 0 FROM held),
totals AS (
    SELECT
        ultimate_owner, count(*) - 1 AS subsidiaries, max(depth) AS max_depth,
        sum(coalesce(capital, 0))::DECIMAL(28, 2) AS capital_total
    FROM members
    LEFT JOIN {{rows company_capitals}} USING (cnpj_basico)
    GROUP BY ALL
),
presence AS (
    SELECT
        ultimate_owner, count(DISTINCT cnpj_completo) AS active_establishments,
        count(DISTINCT uf) AS states
    FROM members
    LEFT JOIN (FROM {{rows stage_establishments}} WHERE situacao_cadastral_desc = 'ATIVA')
        USING (cnpj_basico)
    GROUP BY ALL
)
FROM totals JOIN presence USING (ultimate_owner)
