-- The expected check digits and the verdict for the column `digits` in scope.
SELECT
    if(length(digits) = 14, first::VARCHAR || second::VARCHAR, NULL) AS expected_dv,
    CASE
        WHEN length(digits) != 14 THEN 'bad_length'
        WHEN replace(digits, digits[1], '') = '' THEN 'repeated'
        ELSE if(digits[13:] = expected_dv, 'valid', 'wrong_check')
    END AS verdict
FROM (
    SELECT
        split(rpad(digits, 12, '0'), '')::DOUBLE[] AS body,
        list_dot_product(body, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INTEGER % 11 AS first_rest,
        if(first_rest < 2, 0, 11 - first_rest) AS first,
        list_dot_product(body || [first], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INTEGER % 11
            AS second_rest,
        if(second_rest < 2, 0, 11 - second_rest) AS second
)
