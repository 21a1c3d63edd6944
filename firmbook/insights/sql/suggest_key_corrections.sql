WITH mistyped AS (
    SELECT digits AS typed, count(*) AS requests
    FROM {{rows normalize_keys}}
    WHERE length(digits) = 14 AND NOT is_valid AND replace(digits, digits[1], '') != ''
    GROUP BY ALL
),
registered AS (
    SELECT cnpj
    FROM (SELECT cnpj, {{digits cnpj}} AS digits FROM {{rows establishment_documents}}),
        LATERAL {{rows key_verdict}}
    WHERE verdict = 'valid' AND cnpj = digits
),
-- One slip leaves the first or the last six digits as they were.
near AS (
    SELECT typed, cnpj, requests FROM mistyped JOIN registered ON typed[:6] = cnpj[:6]
    UNION SELECT typed, cnpj, requests FROM mistyped JOIN registered ON typed[9:] = cnpj[9:]
)
FROM near WHERE damerau_levenshtein(typed, cnpj) = 1
