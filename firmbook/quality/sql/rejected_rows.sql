WITH keys (table_name, key_text, pattern, cnpj_ordem, cnpj_dv) AS (
    SELECT 'estabelecimento', cnpj_basico, '[0-9]{8}', cnpj_ordem, cnpj_dv FROM estabelecimento
    UNION ALL SELECT 'empresa', cnpj_basico, '[0-9]{8}', '0000', '00' FROM empresa
    UNION ALL SELECT 'socio', cnpj_basico, '[0-9]{8}', '0000', '00' FROM socio
    UNION ALL SELECT 'simples', cnpj_basico, '[0-9]{8}', '0000', '00' FROM simples
    UNION ALL SELECT 'cnae', codigo, '[0-9]+', '0000', '00' FROM cnae
    UNION ALL SELECT 'municipio', codigo, '[0-9]+', '0000', '00' FROM municipio
)
SELECT
    table_name, key_text,
    CASE
        WHEN key_text IS NULL THEN 'null_key'
        WHEN NOT regexp_full_match(key_text, pattern) THEN 'bad_key'
        WHEN length(cnpj_ordem) IS DISTINCT FROM 4 THEN 'bad_order'
        WHEN length(cnpj_dv) IS DISTINCT FROM 2 THEN 'bad_check'
    END AS reason
FROM keys
WHERE reason IS NOT NULL
