SELECT mes, lag(mes) OVER (ORDER BY mes) AS previous_mes, lead(mes) OVER (ORDER BY mes) AS next_mes
FROM (SELECT DISTINCT mes FROM estabelecimento_mensal)
