SELECT * EXCLUDE (mes, previous_mes, next_mes)
FROM {{per_drop kpi_dashboard}}
WHERE next_mes IS NULL
