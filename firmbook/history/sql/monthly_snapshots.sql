SELECT DISTINCT ON (mes, cnpj) *
FROM (
    SELECT
        mes, {{squeeze cnpj_basico || cnpj_ordem || cnpj_dv}} AS cnpj, recebido_em,
        * EXCLUDE (mes, recebido_em)
    FROM estabelecimento_mensal
)
WHERE cnpj != ''
ORDER BY COLUMNS(*) DESC NULLS LAST
