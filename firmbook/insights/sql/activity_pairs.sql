WITH practised AS (
    SELECT *, count(*) OVER (PARTITION BY cnae_codigo) AS support FROM {{rows practised_activities}}
)
SELECT
    a.cnae_codigo AS cnae_a,
    b.cnae_codigo AS cnae_b,
    count(*) AS together,
    count(*) * (SELECT count(DISTINCT cnpj_completo) FROM practised) / (a.support * b.support)
        AS lift
FROM practised a
JOIN practised b ON a.cnpj_completo = b.cnpj_completo AND a.cnae_codigo < b.cnae_codigo
GROUP BY 1, 2, a.support, b.support
HAVING together >= 5
