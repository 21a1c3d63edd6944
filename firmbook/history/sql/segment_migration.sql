WITH segments AS (
    SELECT mes, previous_mes, next_mes, cnpj_basico, arg_max(segmento, score) AS segment
    FROM {{per_drop company_segmentation}}
    GROUP BY ALL
)
SELECT
    mes,
    coalesce(earlier.segment, 'FORA') AS from_segment,
    coalesce(later.segment, 'FORA') AS to_segment,
    count(*) AS companies
FROM (SELECT cnpj_basico, mes, segment FROM segments WHERE previous_mes IS NOT NULL) later
FULL JOIN (
    SELECT cnpj_basico, next_mes AS mes, segment FROM segments WHERE next_mes IS NOT NULL
) earlier USING (cnpj_basico, mes)
GROUP BY ALL
