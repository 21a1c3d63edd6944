WITH snapshots AS {{rows monthly_snapshots}}
SELECT months.*, cnpj, json
FROM {{rows snapshot_months}} months, LATERAL (
    WITH estabelecimento AS (SELECT * EXCLUDE (cnpj) FROM snapshots WHERE mes = months.mes)
    FROM {{rows json_documents}}
)
