SELECT mes, cnpj, min(mes) OVER (PARTITION BY cnpj, json) AS first_mes
FROM {{rows monthly_documents}}
