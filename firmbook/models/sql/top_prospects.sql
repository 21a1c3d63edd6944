SELECT
    cnpj_completo, razao_social_clean, score, segmento, acao_recomendada, setor_economico, uf,
    capital_social_valor, email_clean
FROM {{rows company_segmentation}}
WHERE score >= 60 AND email_clean IS NOT NULL
ORDER BY score DESC, capital_social_valor DESC, 1, 2, 4, 5, 6, 7, 9
LIMIT 100
