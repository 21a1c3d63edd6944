SELECT
    mes, path, table_name, width, record_text,
    [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS f
FROM {{rows decoded_records}}
JOIN {{rows file_marks}} ON contains(file_name, mark)
WHERE record_text != ''
