WITH texts AS MATERIALIZED {{per_drop json_documents}},
updates AS (
    SELECT
        mes,
        count(later.json) AS documents,
        coalesce(sum(strlen(later.json)), 0)::BIGINT AS json_bytes,
        count(*) - count(earlier.json) AS added,
        count(*) FILTER (earlier.json != later.json) AS changed,
        count(*) - count(later.json) AS removed
    FROM texts later
    FULL JOIN (SELECT cnpj, next_mes AS mes, json FROM texts) earlier USING (cnpj, mes)
    GROUP BY mes
),
totals AS (
    SELECT mes, count(*) FILTER (len(f) = width AND table_name = 'estabelecimento') AS total
    FROM {{rows split_records}}
    GROUP BY mes
)
FROM totals JOIN updates USING (mes)
