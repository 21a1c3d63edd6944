WITH assigned AS (
    SELECT mes, coalesce(table_name, 'other') AS table_name, path, content, arrived_at
    FROM {{rows decoded_records}}
    LEFT JOIN {{rows file_marks}} ON contains(file_name, mark)
),
expected AS (
    SELECT DISTINCT mes, unnest((SELECT list(table_name) FROM {{rows file_marks}}) || ['other'])
        AS table_name
    FROM assigned
)
SELECT
    mes, table_name,
    count(DISTINCT path) AS files,
    count(path) AS records,
    (coalesce(sum(octet_length(content)), 0) + records)::BIGINT AS bytes,
    max(arrived_at) AS last_arrival
FROM expected
LEFT JOIN assigned USING (mes, table_name)
GROUP BY mes, table_name
