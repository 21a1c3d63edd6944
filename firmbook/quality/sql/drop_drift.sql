WITH months AS (SELECT mes FROM {{rows drop_months}}),
cells AS (
    SELECT 'empresa' AS table_name, * FROM (
        FROM months LEFT JOIN (SELECT *, 1 AS present FROM {{delivered empresa}}) USING (mes)
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (mes, present))))
    UNION ALL
    SELECT 'estabelecimento' AS table_name, * FROM (
        FROM months LEFT JOIN (SELECT *, 1 AS present FROM {{delivered estabelecimento}}) USING (mes)
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (mes, present))))
    UNION ALL
    SELECT 'socio' AS table_name, * FROM (
        FROM months LEFT JOIN (SELECT *, 1 AS present FROM {{delivered socio}}) USING (mes)
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (mes, present))))
    UNION ALL
    SELECT 'simples' AS table_name, * FROM (
        FROM months LEFT JOIN (SELECT *, 1 AS present FROM {{delivered simples}}) USING (mes)
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (mes, present))))
    UNION ALL
    FROM (
        SELECT table_name, mes, len(f) AS present, f[1] AS codigo, f[2] AS descricao
        FROM (FROM months, {{rows file_marks}} WHERE width = 2)
        LEFT JOIN (FROM {{rows split_records}} WHERE len(f) = 2) USING (mes, table_name)
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (codigo, descricao))
),
counts AS (
    SELECT
        mes, table_name, column_name,
        count(present) AS row_count, count(raw) / nullif(row_count, 0) AS fill_rate
    FROM cells GROUP BY mes, table_name, column_name
),
pairs AS (
    SELECT
        *,
        lag(row_count) OVER history AS old_count,
        lag(fill_rate) OVER history AS old_rate,
        (fill_rate * row_count + old_rate * old_count) / (row_count + old_count) AS pooled
    FROM counts
    WINDOW history AS (PARTITION BY table_name, column_name ORDER BY mes)
)
SELECT
    mes, table_name, column_name, row_count,
    row_count / nullif(old_count, 0) - 1 AS row_change,
    fill_rate,
    fill_rate - old_rate AS fill_change,
    least(row_count, old_count) = 0 OR abs(row_change) > 0.1 OR (
        abs(fill_change) > 0.01
        AND fill_change ** 2 > 16 * pooled * (1 - pooled) * (1 / row_count + 1 / old_count)
    ) AS drifted
FROM pairs
WHERE old_count IS NOT NULL
