WITH good AS (
    SELECT load_day, map_keys(fields) AS keys, count(*) OVER (PARTITION BY load_day) AS day_lines
    FROM judged_lines
    WHERE verdict = 'good'
)
SELECT load_day, json_key, 'extra' AS drift, count(*) AS line_count, day_lines
FROM (SELECT *, unnest(keys) AS json_key FROM good)
WHERE json_key NOT IN (FROM review_column_names)
GROUP BY ALL
UNION ALL
SELECT load_day, column_name, 'missing', count(*), day_lines
FROM good
JOIN review_column_names ON NOT list_contains(keys, column_name)
GROUP BY ALL
