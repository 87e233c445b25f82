SELECT object_key, line_no, load_day, if(bad_column IS NULL, 'not_object', 'bad_value') AS reason,
       bad_column, text AS line_text
FROM judged_lines
WHERE verdict = 'malformed'
