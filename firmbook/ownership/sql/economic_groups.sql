WITH RECURSIVE ties (a, b) AS (
    SELECT owner, owned FROM {{rows ownership_links}}
    UNION SELECT cnpj_basico, min(cnpj_basico) OVER (PARTITION BY documento, nome)
    FROM {{rows partner_seats}}
    UNION SELECT cnpj_basico, cnpj_basico FROM {{rows stage_partners}}
),
adjacent AS MATERIALIZED (FROM ties UNION SELECT b, a FROM ties),
least_reached (cnpj_basico, group_id) USING KEY (cnpj_basico) AS (
    SELECT DISTINCT a, a FROM adjacent
    UNION ALL
    SELECT b, min(sender.group_id)
    FROM least_reached sender
    JOIN adjacent ON a = sender.cnpj_basico
    JOIN recurring.least_reached receiver ON receiver.cnpj_basico = b
    WHERE sender.group_id < receiver.group_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM least_reached
