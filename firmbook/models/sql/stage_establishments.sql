SELECT
    cnpj_basico, cnpj_ordem, cnpj_dv,
    concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj_completo,
    coalesce(MAP {'1': 'MATRIZ', '2': 'FILIAL'}[identificador_matriz_filial], 'NAO_INFORMADO')
        AS tipo_estabelecimento,
    identificador_matriz_filial AS tipo_estabelecimento_codigo,
    {{clean nome_fantasia}} AS nome_fantasia_clean,
    nome_fantasia AS nome_fantasia_raw,
    {{status situacao_cadastral}} AS situacao_cadastral_desc,
    situacao_cadastral AS situacao_cadastral_codigo,
    {{date data_situacao_cadastral}} AS data_situacao_cadastral,
    {{date data_inicio_atividade}} AS data_inicio_atividade,
    {{integer motivo_situacao_cadastral}} AS motivo_situacao_cadastral_codigo,
    cnae_principal AS cnae_principal_codigo,
    cnaes_secundarios,
    upper(uf) AS uf,
    {{integer codigo_municipio}} AS codigo_municipio,
    lower(trim(correio_eletronico, ' ')) AS email_clean,
    correio_eletronico AS email_raw,
    {{clean tipo_logradouro}} AS tipo_logradouro,
    {{clean logradouro}} AS logradouro,
    numero,
    {{clean complemento}} AS complemento,
    {{clean bairro}} AS bairro,
    cep,
    coalesce(ddd1 || '-' || telefone1, ddd1, telefone1, '') AS telefone1_formatado,
    coalesce(ddd2 || '-' || telefone2, ddd2, telefone2, '') AS telefone2_formatado,
    coalesce(ddd_fax || '-' || fax, ddd_fax, fax, '') AS fax_formatado
FROM estabelecimento
WHERE cnpj_basico SIMILAR TO '[0-9]{8}' AND length(cnpj_ordem) = 4 AND length(cnpj_dv) = 2
