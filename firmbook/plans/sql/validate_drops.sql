WITH records AS MATERIALIZED (FROM {{rows split_records}} WHERE len(f) = width),
declared (table_name, source, column_name, must_be_unique) AS (
    SELECT
        table_name, table_name, if(width = 2, 'codigo', 'cnpj_basico'),
        width = 2 OR table_name = 'empresa'
    FROM {{rows file_marks}}
    UNION ALL SELECT 'stage_companies', 'empresa', 'cnpj_basico', true
    UNION ALL SELECT 'stage_establishments', 'estabelecimento', 'cnpj_completo', false
),
keys (mes, table_name, key) AS (
    SELECT mes, table_name, f[1] FROM records
    UNION ALL
    SELECT mes, 'stage_companies', f[1] FROM records
    WHERE table_name = 'empresa' AND f[1] SIMILAR TO '[0-9]{8}'
    UNION ALL
    SELECT mes, 'stage_establishments', f[1] || f[2] || f[3] FROM records
    WHERE table_name = 'estabelecimento' AND f[1] SIMILAR TO '[0-9]{8}'
        AND length(f[2]) = 4 AND length(f[3]) = 2
),
counted AS (
    SELECT
        mes, table_name,
        sum(copies) FILTER (key IS NULL) AS nulls, count(key) FILTER (copies > 1) AS repeats
    FROM (SELECT *, count(*) AS copies FROM keys GROUP BY ALL)
    GROUP BY ALL
),
deliveries AS (
    SELECT mes, list(DISTINCT table_name) AS delivered
    FROM {{rows decoded_records}} JOIN {{rows file_marks}} ON contains(file_name, mark)
    GROUP BY mes
)
SELECT
    mes, table_name, column_name, test,
    if(source IN delivered, coalesce(if(test = 'unique', repeats, nulls), 0), NULL)::BIGINT
        AS failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'missing' END AS status
FROM (FROM deliveries, declared, (VALUES ('not_null'), ('unique')) tests (test))
LEFT JOIN counted USING (mes, table_name)
WHERE test = 'not_null' OR must_be_unique
