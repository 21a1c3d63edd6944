SELECT
    (SELECT count(*) FROM estabelecimento) AS total,
    count(*) AS archived,
    coalesce(sum(strlen(json)), 0)::BIGINT AS json_bytes
FROM {{rows json_documents}}
