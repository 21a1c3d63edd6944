WITH sites AS (
    SELECT DISTINCT ON (cnpj) *
    FROM (SELECT {{squeeze cnpj_basico || cnpj_ordem || cnpj_dv}} AS cnpj, * FROM estabelecimento)
    WHERE cnpj != ''
    ORDER BY COLUMNS(*) DESC NULLS LAST
),
companies AS (SELECT DISTINCT ON (cnpj_basico) * FROM empresa ORDER BY COLUMNS(*) DESC NULLS LAST),
regimes AS (SELECT DISTINCT ON (cnpj_basico) * FROM simples ORDER BY COLUMNS(*) DESC NULLS LAST)
SELECT
    cnpj,
    {{shown razao_social}} AS razao_social,
    {{shown nome_fantasia}} AS nome_fantasia,
    coalesce(
        MAP {
            '01': 'Nula', '02': 'Ativa', '03': 'Suspensa', '04': 'Inapta', '08': 'Baixada'
        }[lpad(situacao_cadastral, 2, '0')],
        {{squeeze situacao_cadastral}}
    ) AS situacao_cadastral,
    {{shown {{iso_date data_situacao_cadastral}} }} AS data_situacao_cadastral,
    coalesce(
        MAP {'1': 'Matriz', '2': 'Filial'}[identificador_matriz_filial],
        {{squeeze identificador_matriz_filial}}
    ) AS matriz_filial,
    {{shown {{iso_date data_inicio_atividade}} }} AS data_inicio_atividade,
    {{shown cnae_principal}} AS cnae_principal,
    coalesce([{{squeeze code}} FOR code IN split(nullif(cnaes_secundarios, ''), ',')], [])
        AS cnaes_secundarios,
    {{shown natureza.descricao}} AS natureza_juridica,
    {{shown logradouro}} AS logradouro,
    {{shown numero}} AS numero,
    {{shown complemento}} AS complemento,
    {{shown bairro}} AS bairro,
    {{shown cep}} AS cep,
    {{shown uf}} AS uf,
    {{shown city.descricao}} AS municipio,
    {{shown correio_eletronico}} AS email,
    {{rows phone_slots}} AS telefones,
    {{shown capital_social}} AS capital_social,
    coalesce(
        MAP {
            '00': 'Não informado', '01': 'Microempresa (ME)',
            '03': 'Empresa de Pequeno Porte (EPP)', '05': 'Demais'
        }[porte_empresa],
        {{shown porte_empresa}}
    ) AS porte_empresa,
    {{shown opcao_simples}} AS opcao_simples,
    {{shown {{iso_date data_opcao_simples}} }} AS data_opcao_simples,
    {{shown opcao_mei}} AS opcao_mei,
    {{shown {{iso_date data_opcao_mei}} }} AS data_opcao_mei,
    coalesce(qsa, []) AS qsa
FROM sites
LEFT JOIN companies USING (cnpj_basico)
LEFT JOIN regimes USING (cnpj_basico)
LEFT JOIN {{rows partner_lists}} USING (cnpj_basico)
LEFT JOIN natureza ON natureza.codigo = natureza_juridica
LEFT JOIN municipio city ON city.codigo = codigo_municipio
