WITH prospects AS (
    SELECT DISTINCT ON (uf, municipio_nome, cnpj_completo) *
    FROM {{rows company_segmentation}}
    WHERE uf IS NOT NULL AND municipio_nome IS NOT NULL
    ORDER BY score DESC, capital_social_valor DESC
)
SELECT
    uf, municipio_nome,
    row_number() OVER (
        PARTITION BY uf, municipio_nome ORDER BY score DESC, capital_social_valor DESC,
            cnpj_completo
    )::INTEGER AS posicao,
    cnpj_completo, score, capital_social_valor
FROM prospects
QUALIFY posicao <= 10
