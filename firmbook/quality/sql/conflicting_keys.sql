WITH keyed (table_name, key_text, record) AS (
    SELECT 'empresa', cnpj_basico, to_json(t) FROM empresa t
    UNION ALL SELECT 'simples', cnpj_basico, to_json(t) FROM simples t
    UNION ALL SELECT 'estabelecimento', cnpj_basico || cnpj_ordem || cnpj_dv, to_json(t)
    FROM estabelecimento t
),
repeated AS (
    SELECT table_name, key_text, count(*) AS row_count, list(DISTINCT record) AS records
    FROM keyed
    WHERE key_text IS NOT NULL
    GROUP BY ALL
    HAVING row_count > 1
)
SELECT
    table_name, key_text, row_count,
    len(records) AS variants,
    list_sort([
        name FOR name IN json_keys(records[1])
        IF list_unique([json_extract(record, name)::VARCHAR FOR record IN records]) > 1
    ]) AS conflicts
FROM repeated
