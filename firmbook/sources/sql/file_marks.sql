-- Each table with the mark in its file names and its number of fields.
SELECT * FROM (
    VALUES
        ('empresa', 'EMPRECSV', 7), ('estabelecimento', 'ESTABELE', 30), ('socio', 'SOCIOCSV', 11),
        ('simples', 'SIMPLES', 7), ('cnae', 'CNAECSV', 2), ('motivo', 'MOTICSV', 2),
        ('municipio', 'MUNICCSV', 2), ('natureza', 'NATJUCSV', 2), ('pais', 'PAISCSV', 2),
        ('qualificacao', 'QUALSCSV', 2)
) marks (table_name, mark, width)
