WITH statuses AS (
    SELECT cnpj, mes, previous_mes, next_mes, {{status situacao_cadastral}} AS status
    FROM {{rows monthly_snapshots}}
    JOIN {{rows snapshot_months}} USING (mes)
),
moves AS (
    SELECT
        mes,
        coalesce(earlier.status, 'AUSENTE') AS from_status,
        coalesce(later.status, 'AUSENTE') AS to_status,
        count(*) AS establishments
    FROM (SELECT cnpj, mes, status FROM statuses WHERE previous_mes IS NOT NULL) later
    FULL JOIN (
        SELECT cnpj, next_mes AS mes, status FROM statuses WHERE next_mes IS NOT NULL
    ) earlier USING (cnpj, mes)
    GROUP BY ALL
)
SELECT *, establishments / sum(establishments) OVER (PARTITION BY mes, from_status) AS share
FROM moves
