SELECT
    cnpj_completo, cnpj_basico, razao_social_clean AS razao_social,
    nome_fantasia_clean AS nome_fantasia, setor_economico, atividade_principal, is_tech_sector,
    porte_empresa_desc AS porte_empresa, natureza_juridica_codigo, capital_social_valor,
    is_capital_significativo, regiao, uf, municipio_nome, is_capital AS empresa_em_capital,
    is_empresa_ativa, situacao_cadastral_desc AS situacao_cadastral, data_situacao_cadastral,
    data_inicio_atividade, anos_funcionamento, regime_tributario_atual, tem_opcao_simples,
    tem_opcao_mei,
    ifnull(total_socios, 0) AS total_socios,
    ifnull(complexidade_societaria, 'NAO_INFORMADO') AS complexidade_societaria,
    ifnull(socios_estrangeiros, 0) > 0 AS tem_participacao_estrangeira,
    ifnull(socios_pessoa_juridica, 0) > 0 AS tem_participacao_corporativa,
    email_clean AS email, telefone1_formatado AS telefone_principal,
    CASE
        WHEN anos_funcionamento > 15 THEN 'MADURA' WHEN anos_funcionamento > 5 THEN 'CONSOLIDADA'
        WHEN anos_funcionamento > 1 THEN 'CRESCIMENTO' WHEN anos_funcionamento <= 1 THEN 'STARTUP'
        ELSE 'NAO_INFORMADO'
    END AS fase_empresa,
    CASE
        WHEN capital_social_valor IS NULL OR capital_social_valor > 1000000 THEN 'GRANDE_CAPITAL'
        WHEN capital_social_valor > 100000 THEN 'MEDIO_CAPITAL'
        WHEN capital_social_valor > 10000 THEN 'PEQUENO_CAPITAL'
        WHEN capital_social_valor != 0 THEN 'MICRO_CAPITAL'
        ELSE 'SEM_CAPITAL'
    END AS faixa_capital
FROM {{rows company_overview}}
LEFT JOIN {{rows ownership_structure}} USING (cnpj_basico)
