WITH texts AS {{per_drop json_documents}},
rebuilt AS (FROM texts WHERE next_mes IS NULL),
published AS (FROM texts WHERE next_mes = (SELECT max(mes) FROM texts))
SELECT
    cnpj,
    CASE
        WHEN published.json = rebuilt.json THEN 'ok'
        WHEN published.json != rebuilt.json THEN 'differs'
        ELSE if(rebuilt.json IS NULL, 'orphan', 'missing')
    END AS status,
    if(status = 'differs', list_sort([
        lower(member) FOR member IN json_keys(rebuilt.json)
        IF json_extract(rebuilt.json, member) IS DISTINCT FROM json_extract(published.json, member)
    ]), []) AS fields
FROM rebuilt
FULL JOIN published USING (cnpj)
