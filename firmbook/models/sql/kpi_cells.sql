SELECT * EXCLUDE (known_capitals) FROM {{rows weighted_kpi_cells}}
