WITH estabelecimento AS (FROM estabelecimento WHERE cnpj_basico LIKE '07%')
FROM {{rows export_documents}}
