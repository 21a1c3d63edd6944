-- Economic sectors by closed range of the five-digit activity class.
WITH sectors (sector, low, high) AS (
    VALUES
        ('AGRICULTURA', 1115, 3220), ('EXTRACAO_MINERAL', 5002, 9900), ('INDUSTRIA', 10112, 33999),
        ('ENERGIA', 35111, 35999), ('AGUA_ESGOTO', 36001, 39000), ('CONSTRUCAO', 41107, 43999),
        ('COMERCIO', 45111, 47997), ('TRANSPORTE', 49116, 53202),
        ('HOSPEDAGEM_ALIMENTACAO', 55108, 56202), ('INFORMACAO_COMUNICACAO', 58115, 63919),
        ('FINANCEIRO', 64110, 66303), ('IMOBILIARIO', 68101, 68220),
        ('PROFISSIONAL_TECNICO', 69112, 75000), ('ADMINISTRATIVO', 77110, 82999),
        ('PUBLICO', 84110, 84302), ('EDUCACAO', 85112, 85996), ('SAUDE', 86101, 88000),
        ('CULTURA_LAZER', 90015, 93299), ('OUTROS_SERVICOS', 94110, 96099),
        ('DOMESTICO', 97001, 97700), ('ORGANISMOS_INTERNACIONAIS', 99001, 99999)
)
SELECT
    codigo AS cnae_codigo,
    {{clean descricao}} AS cnae_descricao,
    coalesce(sector, 'NAO_CLASSIFICADO') AS setor_economico,
    regexp_matches(
        coalesce(descricao, ''),
        'software|tecnologia|informática|programação|desenvolvimento|dados|digital|internet', 'i'
    ) AS is_tech_sector
FROM cnae
LEFT JOIN sectors
    ON try_cast(codigo AS BIGINT) // if(length(codigo) = 7, 100, 1) BETWEEN low AND high
WHERE codigo SIMILAR TO '[0-9]+'
