SELECT
    mes, table_name,
    count(*) FILTER (len(f) = width) AS accepted,
    count(*) FILTER (len(f) != width) AS rejected,
    count(DISTINCT f[1]) FILTER (len(f) = width AND width > 2) AS companies
FROM {{rows split_records}}
GROUP BY ALL
