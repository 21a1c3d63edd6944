SELECT
    documento, nome,
    count(*) AS companies,
    sum(coalesce(capital, 0))::DECIMAL(28, 2) AS capital_total,
    min(entry) AS first_entry
FROM {{rows partner_seats}}
LEFT JOIN {{rows company_capitals}} USING (cnpj_basico)
GROUP BY ALL
HAVING companies > 1
