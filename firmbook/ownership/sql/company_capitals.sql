SELECT cnpj_basico, max(capital_social_valor) AS capital FROM {{rows stage_companies}} GROUP BY ALL
