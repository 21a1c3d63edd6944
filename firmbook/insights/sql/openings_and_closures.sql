WITH lives AS (
    SELECT DISTINCT
        cnpj_completo, uf, situacao_cadastral_desc,
        data_inicio_atividade AS started, data_situacao_cadastral AS ended
    FROM {{rows stage_establishments}}
    WHERE started < DATE '2026-01-01'
),
flows (uf, day, opened, closed) AS (
    SELECT uf, started, 1, 0 FROM lives
    UNION ALL
    SELECT uf, ended, 0, 1 FROM lives
    WHERE situacao_cadastral_desc = 'BAIXADA' AND ended >= started AND ended < DATE '2026-01-01'
    UNION ALL
    SELECT uf, unnest(range(first_month, DATE '2026-01-01', INTERVAL 1 MONTH)), 0, 0
    FROM (SELECT uf, date_trunc('month', min(started)) AS first_month FROM lives GROUP BY uf)
),
monthly AS (
    SELECT
        uf, strftime(day, '%Y-%m') AS mes,
        sum(opened)::BIGINT AS opened, sum(closed)::BIGINT AS closed
    FROM flows GROUP BY ALL
)
SELECT *, sum(opened - closed) OVER (PARTITION BY uf ORDER BY mes)::BIGINT AS stock FROM monthly
