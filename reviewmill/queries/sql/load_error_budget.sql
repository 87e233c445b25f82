SELECT load_day, data_files,
       count(*) FILTER (verdict = 'good') AS good_lines,
       count(*) FILTER (verdict = 'malformed') AS malformed_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       malformed_lines < 1000 AS within_budget
FROM (SELECT load_day, count(*) AS data_files FROM landing_manifest GROUP BY ALL)
LEFT JOIN judged_lines USING (load_day)
GROUP BY load_day, data_files
