SELECT *, count(*) AS row_count
FROM (
    SELECT 'estabelecimento', 'cnpj_basico', cnpj_basico
    FROM estabelecimento ANTI JOIN empresa USING (cnpj_basico)
    UNION ALL SELECT 'socio', 'cnpj_basico', cnpj_basico
    FROM socio ANTI JOIN empresa USING (cnpj_basico)
    UNION ALL SELECT 'simples', 'cnpj_basico', cnpj_basico
    FROM simples ANTI JOIN empresa USING (cnpj_basico)
    UNION ALL SELECT 'estabelecimento', 'cnae_principal', cnae_principal
    FROM estabelecimento ANTI JOIN cnae ON codigo = cnae_principal
    UNION ALL SELECT 'estabelecimento', 'codigo_municipio', codigo_municipio
    FROM estabelecimento ANTI JOIN municipio ON codigo = codigo_municipio
    UNION ALL SELECT 'empresa', 'natureza_juridica', natureza_juridica
    FROM empresa ANTI JOIN natureza ON codigo = natureza_juridica
    UNION ALL SELECT 'empresa', 'qualificacao_responsavel', qualificacao_responsavel
    FROM empresa ANTI JOIN qualificacao ON codigo = qualificacao_responsavel
    UNION ALL SELECT 'socio', 'qualificacao_socio', qualificacao_socio
    FROM socio ANTI JOIN qualificacao ON codigo = qualificacao_socio
) unmatched (table_name, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
