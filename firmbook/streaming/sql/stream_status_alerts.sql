SELECT cnpj, mes, lag(mes) OVER history AS previous_mes, new_status, motivo_situacao_cadastral
    AS motivo
FROM (SELECT *, {{status situacao_cadastral}} AS new_status FROM {{rows monthly_snapshots}})
WINDOW history AS (PARTITION BY cnpj ORDER BY mes)
QUALIFY new_status != 'ATIVA' AND lag(new_status) OVER history = 'ATIVA'
