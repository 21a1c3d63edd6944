SELECT
    segmento, geografia,
    row_number() OVER (ORDER BY total_empresas_ativas DESC, segmento, geografia)::INTEGER
        AS posicao,
    total_empresas_ativas, capital_total_bilhoes, penetracao_tech_nacional, maturidade_digital
FROM {{rows kpi_dashboard}}
WHERE segmento != 'SETORIAL'
