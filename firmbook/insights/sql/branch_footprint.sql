SELECT
    cnpj_basico,
    count(DISTINCT cnpj_completo) AS establishments,
    count(DISTINCT codigo_municipio) AS cities,
    list_sort(list_distinct(list(uf))) AS states,
    first(uf ORDER BY in_state DESC, uf) FILTER (uf IS NOT NULL) AS main_uf,
    min(data_inicio_atividade) AS first_opening,
    max(data_inicio_atividade) AS last_opening
FROM (
    SELECT *, count(DISTINCT cnpj_completo) OVER (PARTITION BY cnpj_basico, uf) AS in_state
    FROM {{rows stage_establishments}}
    WHERE situacao_cadastral_desc = 'ATIVA'
)
GROUP BY cnpj_basico
HAVING establishments >= 2
