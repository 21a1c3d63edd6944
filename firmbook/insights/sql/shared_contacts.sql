WITH given AS (
    SELECT
        cnpj_basico, cnpj_ordem, cnpj_dv,
        unnest(['email', 'phone', 'address']) AS kind,
        unnest([[correio_eletronico], [ddd1, telefone1], [cep, logradouro, numero]]) AS raw_parts
    FROM estabelecimento
    WHERE cnpj_basico SIMILAR TO '[0-9]{8}' AND length(cnpj_ordem) = 4 AND length(cnpj_dv) = 2
)
SELECT
    kind,
    array_to_string(parts, '|') AS contact,
    count(DISTINCT cnpj_basico) AS companies,
    count(DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv) AS establishments
FROM (SELECT *, [{{shown upper(part)}} FOR part IN raw_parts] AS parts FROM given)
WHERE NOT list_contains(parts, '')
GROUP BY ALL
HAVING companies >= 5
