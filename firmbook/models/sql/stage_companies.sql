SELECT
    cnpj_basico,
    {{clean razao_social}} AS razao_social_clean,
    razao_social AS razao_social_raw,
    {{integer natureza_juridica}} AS natureza_juridica_codigo,
    {{integer qualificacao_responsavel}} AS qualificacao_responsavel_codigo,
    if(capital_social != '', {{amount capital_social}}, 0) AS capital_social_valor,
    CASE porte_empresa
        WHEN '00' THEN 'NAO_INFORMADO' WHEN '01' THEN 'MICRO_EMPRESA'
        WHEN '03' THEN 'PEQUENA_EMPRESA' WHEN '05' THEN 'DEMAIS_EMPRESAS' ELSE 'OUTROS'
    END AS porte_empresa_desc,
    porte_empresa AS porte_empresa_codigo,
    {{integer ente_federativo}} AS ente_federativo_codigo
FROM empresa
WHERE cnpj_basico SIMILAR TO '[0-9]{8}'
