SELECT
    regiao, uf, setor_economico,
    row_number() OVER (ORDER BY score_oportunidade DESC, ranking_geral)::INTEGER AS posicao,
    empresas_qualificadas, penetracao_tech, capital_medio, classificacao_oportunidade,
    estrategia_entrada
FROM {{rows market_opportunities}}
WHERE score_oportunidade >= 65 AND empresas_qualificadas >= 50
