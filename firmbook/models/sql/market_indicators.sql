SELECT * EXCLUDE (mean_capital, mean_age) FROM {{rows state_markets}}
