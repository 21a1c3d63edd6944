SELECT
    {{squeeze documento_socio}} AS documento, {{squeeze nome_socio_clean}} AS nome, cnpj_basico,
    min(data_entrada_sociedade) AS entry
FROM {{rows stage_partners}}
WHERE documento != '' AND nome != ''
GROUP BY ALL
