SELECT
    cnpj_basico,
    count(*) AS total_socios,
    count(*) FILTER (tipo_socio_codigo = '2') AS socios_pessoa_fisica,
    count(*) FILTER (tipo_socio_codigo = '1') AS socios_pessoa_juridica,
    count(*) FILTER (tipo_socio_codigo = '3') AS socios_estrangeiros,
    count(DISTINCT tipo_socio) AS tipos_socios_distintos,
    count(DISTINCT qualificacao_socio_codigo) AS qualificacoes_distintas,
    count(*) FILTER (faixa_etaria_codigo = '3') AS socios_21_30,
    count(*) FILTER (faixa_etaria_codigo = '4') AS socios_31_40,
    count(*) FILTER (faixa_etaria_codigo = '5') AS socios_41_50,
    count(*) FILTER (faixa_etaria_codigo SIMILAR TO '[678]') AS socios_51_80,
    socios_estrangeiros > 0 AS tem_participacao_estrangeira,
    socios_pessoa_juridica > 0 AS tem_participacao_corporativa,
    if(total_socios = 1, 'SIMPLES', if(total_socios <= 5, 'MEDIA', 'COMPLEXA'))
        AS complexidade_societaria
FROM {{rows stage_partners}}
GROUP BY cnpj_basico
