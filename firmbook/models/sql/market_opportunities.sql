SELECT
    * EXCLUDE (mean_capital, mean_age),
    -- Every market has 40 points, and five more for each threshold that it reaches.
    (40 + 5 * len([
        1 FOR reached IN [
            empresas_qualificadas >= 20, empresas_qualificadas >= 50, empresas_qualificadas >= 100,
            mean_capital >= 10000, mean_capital >= 50000, mean_capital >= 100000,
            penetracao_tech >= 5, penetracao_tech >= 10, penetracao_tech >= 20,
            percentual_contatavel >= 40, percentual_contatavel >= 60,
            mean_age BETWEEN 3 AND 8
        ] IF reached
    ]))::INTEGER AS score_oportunidade,
    row_number() OVER (
        ORDER BY empresas_qualificadas DESC, mean_capital DESC, penetracao_tech DESC,
            regiao, uf, setor_economico
    )::INTEGER AS ranking_geral,
    CASE
        WHEN score_oportunidade < 50 THEN 'OPORTUNIDADE_BAIXA'
        WHEN score_oportunidade < 65 THEN 'OPORTUNIDADE_MEDIA'
        WHEN score_oportunidade < 80 THEN 'OPORTUNIDADE_ALTA'
        ELSE 'OPORTUNIDADE_PREMIUM'
    END AS classificacao_oportunidade,
    CASE
        WHEN score_oportunidade < 50 THEN 'MONITORAMENTO'
        WHEN score_oportunidade >= 80 AND penetracao_tech >= 15 THEN 'ENTRADA_IMEDIATA'
        WHEN score_oportunidade < 65 OR empresas_qualificadas < 50 THEN 'ANALISE_DETALHADA'
        ELSE 'PLANEJAMENTO_RAPIDO'
    END AS estrategia_entrada
FROM {{rows state_markets}}
WHERE empresas_qualificadas >= 10
