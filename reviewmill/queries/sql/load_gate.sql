WITH days AS (
    SELECT load_day, count(*) AS trigger_count
    FROM normalize_load_triggers
    WHERE NOT rejected
    GROUP BY ALL
)
SELECT load_day, trigger_count, count(object_key) AS data_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, data_files > 0 AS should_load,
       CASE WHEN data_files = 0 THEN 'No S3 files found for processing' END AS message
FROM days
LEFT JOIN landing_manifest USING (load_day)
GROUP BY load_day, trigger_count
