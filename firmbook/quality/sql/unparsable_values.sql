WITH cells AS (
    SELECT 'empresa' AS table_name, cnpj_basico, column_name, raw
    FROM empresa UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        natureza_juridica, qualificacao_responsavel, capital_social, ente_federativo
    ))
    UNION ALL
    SELECT 'estabelecimento', cnpj_basico, column_name, raw
    FROM estabelecimento UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        data_situacao_cadastral, motivo_situacao_cadastral, data_inicio_atividade, codigo_municipio
    ))
    WHERE length(cnpj_ordem) = 4 AND length(cnpj_dv) = 2
    UNION ALL
    SELECT 'socio', cnpj_basico, column_name, raw
    FROM socio UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        qualificacao_socio, data_entrada_sociedade, codigo_pais, qualificacao_representante
    ))
    UNION ALL
    SELECT 'simples', cnpj_basico, column_name, raw
    FROM simples UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        data_opcao_simples, data_exclusao_simples, data_opcao_mei, data_exclusao_mei
    ))
),
judged AS (
    SELECT
        *,
        CASE
            WHEN raw IS NULL OR raw = '' THEN NULL
            WHEN column_name LIKE 'data%' AND raw IN ('0', '00000000') THEN NULL
            WHEN column_name LIKE 'data%' THEN {{date raw}} IS NOT NULL
            WHEN column_name = 'capital_social' THEN {{amount raw}} IS NOT NULL
            ELSE {{integer raw}} IS NOT NULL
        END AS readable
    FROM cells
    WHERE cnpj_basico SIMILAR TO '[0-9]{8}'
)
SELECT
    table_name, column_name,
    count(*) - count(readable) AS absent,
    count(*) FILTER (readable) AS parsed,
    count(*) FILTER (NOT readable) AS unparsable,
    min(raw) FILTER (NOT readable) AS example
FROM judged
GROUP BY ALL
