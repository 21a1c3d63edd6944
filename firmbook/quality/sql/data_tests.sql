WITH keys (table_name, column_name, must_be_unique, key) AS (
    SELECT 'empresa', 'cnpj_basico', true, cnpj_basico FROM empresa
    UNION ALL SELECT 'estabelecimento', 'cnpj_basico', false, cnpj_basico FROM estabelecimento
    UNION ALL SELECT 'socio', 'cnpj_basico', false, cnpj_basico FROM socio
    UNION ALL SELECT 'simples', 'cnpj_basico', false, cnpj_basico FROM simples
    UNION ALL SELECT 'cnae', 'codigo', true, codigo FROM cnae
    UNION ALL SELECT 'municipio', 'codigo', true, codigo FROM municipio
    UNION ALL SELECT 'natureza', 'codigo', true, codigo FROM natureza
    UNION ALL SELECT 'qualificacao', 'codigo', true, codigo FROM qualificacao
    UNION ALL SELECT 'stage_companies', 'cnpj_basico', true, cnpj_basico
        FROM {{rows stage_companies}}
    UNION ALL SELECT 'stage_establishments', 'cnpj_completo', false, cnpj_completo
    FROM {{rows stage_establishments}}
),
counted AS (SELECT *, count(*) AS copies FROM keys GROUP BY ALL),
results (table_name, column_name, test, failures) AS (
    SELECT table_name, column_name, 'not_null', count(*) - count(key) FROM keys GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(key) FILTER (copies > 1)
    FROM counted WHERE must_be_unique GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM results
