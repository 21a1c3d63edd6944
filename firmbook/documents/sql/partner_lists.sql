SELECT
    cnpj_basico,
    list_sort(list({
        nome_socio: {{shown nome_socio}},
        cnpj_cpf_socio: {{shown cnpj_cpf_socio}},
        qualificacao_socio: {{shown descricao}},
        data_entrada_sociedade: {{shown {{iso_date data_entrada_sociedade}} }},
        identificador_socio: coalesce(
            MAP {
                '1': 'Pessoa Jurídica', '2': 'Pessoa Física', '3': 'Estrangeiro'
            }[identificador_socio],
            {{shown identificador_socio}}
        ),
        faixa_etaria: coalesce(
            MAP {
                '0': 'Não se aplica', '1': '0 a 12 anos', '2': '13 a 20 anos', '3': '21 a 30 anos',
                '4': '31 a 40 anos', '5': '41 a 50 anos', '6': '51 a 60 anos', '7': '61 a 70 anos',
                '8': '71 a 80 anos', '9': 'Mais de 80 anos'
            }[faixa_etaria],
            {{shown faixa_etaria}}
        )
    })) AS qsa
FROM socio
LEFT JOIN qualificacao ON codigo = qualificacao_socio
WHERE cnpj_basico IS NOT NULL
GROUP BY cnpj_basico
