WITH scored AS (
    SELECT
        *,
        20
        + ifnull(MAP {'DEMAIS_EMPRESAS': 25, 'PEQUENA_EMPRESA': 15}[porte_empresa_desc], 5)
        + if(is_tech_sector, 25, 0)
        + if(anos_funcionamento >= 2, 15, 0)
        + if(is_capital_significativo, 20, 0)
        + if(email_clean IS NULL, 0, 10)
        + if(total_socios > 5, 15, if(total_socios > 1, 10, 0)) AS score
    FROM {{rows company_overview}}
    LEFT JOIN {{rows ownership_structure}} USING (cnpj_basico)
    WHERE is_empresa_ativa
)
SELECT
    cnpj_completo, cnpj_basico, razao_social_clean, nome_fantasia_clean,
    CASE
        WHEN score < 40 THEN 'NAO_QUALIFICADO' WHEN score < 60 THEN 'BAIXO_POTENCIAL'
        WHEN score < 80 THEN 'MEDIO_POTENCIAL' ELSE 'ALTO_POTENCIAL'
    END AS segmento,
    score, setor_economico, atividade_principal, porte_empresa_desc, capital_social_valor,
    anos_funcionamento, regime_tributario_atual, regiao, uf, municipio_nome, is_capital,
    is_tech_sector, email_clean, telefone1_formatado, total_socios, complexidade_societaria,
    tem_participacao_estrangeira,
    CASE segmento
        WHEN 'ALTO_POTENCIAL' THEN if(is_tech_sector, 'PRIORIDADE_MAXIMA', 'CONTATO_DIRETO')
        WHEN 'MEDIO_POTENCIAL' THEN if(email_clean IS NULL, 'NURTURING_CAMPAIGN', 'EMAIL_MARKETING')
        WHEN 'BAIXO_POTENCIAL' THEN 'NURTURING_CAMPAIGN'
        ELSE 'MONITORAMENTO'
    END AS acao_recomendada
FROM scored
WHERE score >= 30
