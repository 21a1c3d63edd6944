SELECT cnpj, cnpj[:2] AS cnpj_prefix, json FROM {{rows json_documents}}
