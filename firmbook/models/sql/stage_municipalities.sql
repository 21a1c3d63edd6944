SELECT
    try_cast(codigo AS INTEGER) AS municipio_codigo,
    {{clean descricao}} AS municipio_nome,
    coalesce(state, 'EXTERIOR') AS uf,
    coalesce(region, 'EXTERIOR') AS regiao,
    -- The municipality codes of the state capitals.
    codigo IN (
        '1100205', '1200401', '1302603', '1400100', '1501402', '1600303', '1721000', '2111300',
        '2211001', '2304400', '2408102', '2507507', '2611606', '2704302', '2800308', '2927408',
        '3106200', '3205309', '3304557', '3550308', '4106902', '4205407', '4314902', '5002704',
        '5103403', '5208707', '5300108'
    ) AS is_capital
FROM municipio
LEFT JOIN {{rows states}} ON code = codigo[:2]
WHERE codigo SIMILAR TO '[0-9]+'
