-- Every key of the listing or of a line, with its folder and, for a data file, its day.
SELECT object_key, regexp_extract(object_key, '^([^/]*)/', 1) AS folder,
       CASE WHEN regexp_full_match(folder, '\d{8}|\d{4}-\d\d-\d\d') AND folder NOT LIKE '0000%'
            THEN try_strptime(replace(folder, '-', ''), '%Y%m%d')::DATE END AS folder_date,
       CASE WHEN folder_date IS NULL THEN 'other' WHEN folder LIKE '%-%' THEN 'dashed'
            ELSE 'compact' END AS spelling,
       CASE WHEN spelling = 'compact' AND object_key LIKE '%.json.gz' THEN folder END AS load_day
FROM (SELECT object_key FROM landing_objects UNION SELECT object_key FROM landing_lines)
