SELECT
    cnpj_basico,
    MAP {'s': true, 'n': false}[lower(opcao_simples)] AS tem_opcao_simples,
    opcao_simples AS opcao_simples_raw,
    {{date raw.data_opcao_simples}} AS data_opcao_simples,
    {{date raw.data_exclusao_simples}} AS data_exclusao_simples,
    MAP {'s': true, 'n': false}[lower(opcao_mei)] AS tem_opcao_mei,
    opcao_mei AS opcao_mei_raw,
    {{date raw.data_opcao_mei}} AS data_opcao_mei,
    {{date raw.data_exclusao_mei}} AS data_exclusao_mei,
    CASE
        WHEN tem_opcao_simples AND nullif(raw.data_exclusao_simples, '0') IS NULL
            THEN 'SIMPLES_ATIVO'
        WHEN tem_opcao_mei AND nullif(raw.data_exclusao_mei, '0') IS NULL THEN 'MEI_ATIVO'
        WHEN tem_opcao_simples THEN 'SIMPLES_EXCLUIDO'
        WHEN tem_opcao_mei THEN 'MEI_EXCLUIDO'
        ELSE 'REGIME_NORMAL'
    END AS regime_tributario_atual
FROM simples raw
WHERE cnpj_basico SIMILAR TO '[0-9]{8}'
