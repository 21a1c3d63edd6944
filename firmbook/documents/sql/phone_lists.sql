SELECT cnpj_basico, cnpj_ordem, cnpj_dv, {{rows phone_slots}} AS telefones
FROM estabelecimento
