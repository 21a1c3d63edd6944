WITH texts AS {{rows monthly_documents}},
latest AS (FROM texts WHERE next_mes IS NULL),
earlier AS (FROM texts WHERE next_mes = (SELECT max(mes) FROM texts))
SELECT
    cnpj,
    CASE
        WHEN earlier.json = latest.json THEN 'same'
        WHEN earlier.json != latest.json THEN 'changed'
        ELSE if(latest.json IS NULL, 'gone', 'new')
    END AS change
FROM latest
FULL JOIN earlier USING (cnpj)
