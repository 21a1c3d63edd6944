WITH names AS (
    SELECT cnpj_basico, {{squeeze max(razao_social_clean)}} AS name
    FROM {{rows stage_companies}} GROUP BY ALL
),
cities AS (
    SELECT cnpj_basico, min(codigo_municipio) AS codigo_municipio
    FROM {{rows stage_establishments}} WHERE tipo_estabelecimento = 'MATRIZ' GROUP BY ALL
),
trigrams AS (
    SELECT cnpj_basico, codigo_municipio, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
        FROM names)
    JOIN cities USING (cnpj_basico)
)
SELECT
    a.cnpj_basico AS cnpj_basico_a, b.cnpj_basico AS cnpj_basico_b, codigo_municipio,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a
JOIN trigrams b USING (codigo_municipio, gram)
WHERE a.cnpj_basico < b.cnpj_basico
GROUP BY 1, 2, 3, a.size, b.size
HAVING similarity >= 0.8
