WITH below AS {{rows ownership_chains}}
SELECT owned AS cnpj_basico, owner AS ultimate_owner, depth
FROM below
WHERE owner NOT IN (SELECT owned FROM below)
