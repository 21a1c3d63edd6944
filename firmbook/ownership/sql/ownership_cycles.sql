WITH below AS {{rows ownership_chains}}
SELECT there.owner AS cnpj_basico, min(there.owned) AS ring_id, count(*) AS ring_size
FROM below there
JOIN below back ON back.owner = there.owned AND back.owned = there.owner
GROUP BY there.owner
