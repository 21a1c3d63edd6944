SELECT *, owner IN (SELECT cnpj_basico FROM {{rows stage_companies}}) AS owner_known
FROM (
    SELECT documento_socio[:8] AS owner, cnpj_basico AS owned, min(data_entrada_sociedade) AS since
    FROM {{rows stage_partners}}
    WHERE tipo_socio = 'PESSOA_JURIDICA' AND documento_socio SIMILAR TO '[0-9]{14}'
        AND owner != owned
    GROUP BY ALL
)
