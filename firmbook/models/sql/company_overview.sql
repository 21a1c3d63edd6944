SELECT
    cnpj_completo, cnpj_basico, razao_social_clean, capital_social_valor, porte_empresa_desc,
    natureza_juridica_codigo, tipo_estabelecimento, nome_fantasia_clean, situacao_cadastral_desc,
    data_situacao_cadastral, data_inicio_atividade, cnae_principal_codigo,
    cnae_descricao AS atividade_principal, setor_economico, is_tech_sector,
    site.uf, codigo_municipio, municipio_nome,
    if(coalesce(regiao, 'EXTERIOR') = 'EXTERIOR' AND state IS NOT NULL, region, regiao) AS regiao,
    is_capital, regime_tributario_atual, tem_opcao_simples, tem_opcao_mei,
    email_clean, telefone1_formatado,
    (2026 - year(data_inicio_atividade))::INTEGER AS anos_funcionamento,
    situacao_cadastral_desc = 'ATIVA' AS is_empresa_ativa,
    coalesce(capital_social_valor >= 10000, false) AS is_capital_significativo
FROM {{rows stage_establishments}} site
JOIN {{rows stage_companies}} USING (cnpj_basico)
LEFT JOIN {{rows stage_tax_regime}} USING (cnpj_basico)
LEFT JOIN {{rows stage_activities}} ON cnae_codigo = cnae_principal_codigo
LEFT JOIN {{rows stage_municipalities}} ON municipio_codigo = codigo_municipio
LEFT JOIN {{rows states}} ON state = site.uf
WHERE tipo_estabelecimento = 'MATRIZ' AND situacao_cadastral_desc IN ('ATIVA', 'SUSPENSA')
