SELECT mes, cnpj, if(lag(json) OVER history IS NULL, 'new', 'changed') AS change, json
FROM {{rows monthly_documents}}
WINDOW history AS (PARTITION BY cnpj ORDER BY mes)
QUALIFY json IS DISTINCT FROM lag(json) OVER history
