SELECT
    upper(uf) AS uf, {{status situacao_cadastral}} AS situacao_cadastral_desc,
    count(*) AS establishments
FROM {{rows merge_establishments}}
GROUP BY 1, 2
