SELECT
    *,
    split_part(path, '/', 1) AS mes,
    split_part(path, '/', -1) AS file_name,
    coalesce(array_to_string([
        -- The characters of the CP1252 bytes 128 to 159; a question mark where there is none.
        if(byte BETWEEN 128 AND 159, '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[byte - 127], chr(byte))
        FOR byte IN [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(content), '..')]
    ], ''), '') AS record_text
FROM drop_records
