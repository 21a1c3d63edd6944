WITH cells AS (
    SELECT 'empresa' AS table_name, * FROM empresa
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (*))
    UNION ALL SELECT 'socio', * FROM socio UNPIVOT INCLUDE NULLS (raw FOR column_name IN (*))
    UNION ALL SELECT 'simples', * FROM simples UNPIVOT INCLUDE NULLS (raw FOR column_name IN (*))
    UNION ALL SELECT 'estabelecimento', *
    FROM estabelecimento UNPIVOT INCLUDE NULLS (raw FOR column_name IN (*))
)
SELECT
    table_name, column_name,
    count(*) AS row_count,
    count(*) FILTER (raw IS NULL) AS nulls,
    count(*) FILTER (raw SIMILAR TO ' *') AS blanks,
    max(length(raw))::INTEGER AS max_length,
    count(DISTINCT raw) AS distinct_values
FROM cells
GROUP BY ALL
