WITH seats AS (
    SELECT
        mes, cnpj_basico,
        {{shown upper(cnpj_cpf_socio)}} AS documento, {{shown upper(nome_socio)}} AS nome
    FROM {{delivered socio}}
    WHERE cnpj_basico SIMILAR TO '[0-9]{8}'
),
months AS (SELECT mes, lead(mes) OVER (ORDER BY mes) AS next_mes FROM seats GROUP BY mes),
later AS (FROM seats WHERE mes IN (SELECT next_mes FROM months)),
earlier AS (
    SELECT next_mes AS mes, cnpj_basico, documento, nome
    FROM seats JOIN months USING (mes)
    WHERE next_mes IS NOT NULL
)
SELECT *, 'joined' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later)
