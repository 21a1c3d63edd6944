SELECT
    request_id,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN json IS NULL THEN 'not_found' ELSE 'found' END
        AS outcome,
    cnpj, json
FROM (SELECT *, if(is_valid, digits, NULL) AS cnpj FROM {{rows normalize_keys}})
LEFT JOIN {{rows json_documents}} USING (cnpj)
