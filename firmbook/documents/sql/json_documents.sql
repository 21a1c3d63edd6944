SELECT cnpj, to_json(document)::VARCHAR AS json
FROM (SELECT * EXCLUDE (qsa), qsa AS "QSA" FROM {{rows establishment_documents}}) document
