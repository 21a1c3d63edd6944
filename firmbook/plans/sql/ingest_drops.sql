SELECT
    mes, table_name,
    if(width > 2, f[1][:2], NULL) AS cnpj_prefix,
    count(*) AS row_count,
    sum(width - list_count(f))::BIGINT AS null_fields,
    coalesce(sum(list_sum([length(field) FOR field IN f])), 0)::BIGINT AS characters
FROM {{rows split_records}}
WHERE len(f) = width
GROUP BY ALL
