SELECT
    cnpj_basico,
    coalesce(
        MAP {'1': 'PESSOA_JURIDICA', '2': 'PESSOA_FISICA', '3': 'ESTRANGEIRO'}[identificador_socio],
        'OUTROS'
    ) AS tipo_socio,
    identificador_socio AS tipo_socio_codigo,
    {{clean nome_socio}} AS nome_socio_clean,
    nome_socio AS nome_socio_raw,
    trim(nullif(cnpj_cpf_socio, ''), ' ') AS documento_socio,
    CASE coalesce(length(documento_socio), -1)
        WHEN 11 THEN 'CPF' WHEN 14 THEN 'CNPJ' WHEN -1 THEN 'NAO_INFORMADO' ELSE 'INVALIDO'
    END AS tipo_documento_socio,
    {{integer qualificacao_socio}} AS qualificacao_socio_codigo,
    {{date data_entrada_sociedade}} AS data_entrada_sociedade,
    {{integer codigo_pais}} AS codigo_pais,
    {{clean representante_legal}} AS representante_legal_clean,
    representante_legal AS representante_legal_raw,
    {{clean nome_representante}} AS nome_representante_clean,
    nome_representante AS nome_representante_raw,
    {{integer qualificacao_representante}} AS qualificacao_representante_codigo,
    coalesce(
        MAP {
            '0': 'NAO_SE_APLICA', '1': '0_12_ANOS', '2': '13_20_ANOS', '3': '21_30_ANOS',
            '4': '31_40_ANOS', '5': '41_50_ANOS', '6': '51_60_ANOS', '7': '61_70_ANOS',
            '8': '71_80_ANOS', '9': 'MAIS_80_ANOS'
        }[faixa_etaria],
        'NAO_INFORMADO'
    ) AS faixa_etaria_desc,
    faixa_etaria AS faixa_etaria_codigo
FROM socio
WHERE cnpj_basico SIMILAR TO '[0-9]{8}'
