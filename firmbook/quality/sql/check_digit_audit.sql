SELECT cnpj, expected_dv, verdict
FROM (
    SELECT DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, {{digits cnpj}} AS digits
    FROM estabelecimento
    WHERE cnpj IS NOT NULL
), LATERAL {{rows key_verdict}}
