SELECT
    row_number() OVER (
        ORDER BY score DESC, capital_social_valor DESC, cnpj_completo, razao_social_clean,
            acao_recomendada
    ) AS posicao,
    cnpj_completo, razao_social_clean, score, segmento, acao_recomendada, capital_social_valor
FROM {{rows company_segmentation}}
