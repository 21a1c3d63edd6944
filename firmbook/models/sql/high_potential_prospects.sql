SELECT cnpj_completo, razao_social_clean, score, acao_recomendada, setor_economico, uf
FROM {{rows company_segmentation}}
WHERE score >= 80
