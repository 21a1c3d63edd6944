SELECT
    request_id, digits,
    rtrim(
        format('{}.{}.{}/{}-{}', digits[1:2], digits[3:5], digits[6:8], digits[9:12],
            digits[13:14]), './-'
    ) AS masked,
    verdict = 'valid' AS is_valid
FROM (SELECT DISTINCT request_id, {{digits key_text}} AS digits FROM key_lookups),
    LATERAL {{rows key_verdict}}
