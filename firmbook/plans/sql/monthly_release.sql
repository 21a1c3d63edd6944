WITH texts AS (
    SELECT mes, json, lag(json) OVER (PARTITION BY cnpj ORDER BY mes) AS published
    FROM {{per_drop json_documents}}
),
changes AS (
    SELECT
        mes,
        count(*) AS documents,
        count(*) FILTER (published IS NULL) AS new_keys,
        count(*) FILTER (published != json) AS changed_keys,
        count(*) FILTER (published = json) AS same_keys
    FROM texts
    GROUP BY mes
),
ingested AS (
    SELECT
        mes,
        count(*) FILTER (len(f) = width AND table_name = 'estabelecimento') AS total,
        count(*) FILTER (len(f) != width) AS rejected
    FROM {{rows split_records}}
    GROUP BY mes
)
SELECT
    *,
    (sum(new_keys) OVER (ORDER BY mes) - documents)::BIGINT AS gone_keys,
    least(documents, 10) AS sampled,
    least(documents, 10) AS sample_ok,
    documents AS archived
FROM ingested
JOIN changes USING (mes)
