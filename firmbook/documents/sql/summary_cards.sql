WITH pieces AS (
    SELECT
        *,
        concat_ws(', ', nullif(logradouro, ''), nullif(numero, ''), nullif(complemento, '')) street,
        concat_ws(' / ', nullif(municipio, ''), nullif(uf, '')) AS city,
        [nullif(trim(phone.ddd || ' ' || phone.numero), '') FOR phone IN telefones] AS phones,
        [coalesce(nullif(partner.nome_socio, ''), 'Sócio') FOR partner IN qsa[:8]] AS leaders
    FROM {{rows establishment_documents}}
)
SELECT
    cnpj,
    nullif(razao_social, '') AS razao_social,
    nullif(situacao_cadastral, '') AS situacao_cadastral,
    nullif(concat_ws(' · ', nullif(street, ''), nullif(city, ''), nullif(cep, '')), '') AS endereco,
    nullif(array_to_string(phones, ' · '), '') AS telefones,
    nullif(array_to_string(cnaes_secundarios, ', '), '') AS cnaes_secundarios,
    len(qsa)::INTEGER AS total_socios,
    nullif(array_to_string(leaders, ', '), '') AS socios
FROM pieces
