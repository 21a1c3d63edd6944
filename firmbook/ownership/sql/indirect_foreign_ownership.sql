WITH sources AS (
    SELECT cnpj_basico AS owner FROM {{rows ownership_structure}} WHERE tem_participacao_estrangeira
)
SELECT DISTINCT ON (owned) owned AS cnpj_basico, depth AS distance, owner AS nearest_source
FROM (
    SELECT owner, owned, depth FROM {{rows ownership_chains}} JOIN sources USING (owner)
    UNION ALL SELECT owner, owner, 0 FROM sources
)
ORDER BY depth, owner
