SELECT path, table_name, if(len(f) < width, 'too_few', 'too_many') AS reason, record_text
FROM {{rows split_records}}
WHERE len(f) != width
