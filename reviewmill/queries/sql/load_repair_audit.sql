WITH written AS (
    SELECT load_day, unnest(map_keys(fields)) AS column_name,
           unnest(map_values(fields)) ->> '$' AS text
    FROM judged_lines
    WHERE verdict = 'good'
)
SELECT load_day, column_name,
       CASE WHEN NOT regexp_matches(text, '[^ \t-\r]') THEN 'blank'
            WHEN column_name IN ('review_date', 'crawled_at') AND instant IS NULL THEN 'bad_date'
            WHEN contains(text, chr(65533)) THEN 'bad_bytes' END AS repair,
       count(*) AS line_count
FROM written
JOIN review_column_names USING (column_name)
LEFT JOIN written_times USING (text)
WHERE text IS NOT NULL AND repair IS NOT NULL
GROUP BY ALL
