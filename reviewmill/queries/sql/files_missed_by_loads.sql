WITH calls AS (
    SELECT load_day, max(logical_ts) AS last_triggered_at
    FROM normalize_load_triggers
    JOIN load_triggers USING (trigger_id)
    GROUP BY load_day
)
SELECT load_day, last_triggered_at, max(last_modified) AS last_landed_at, count(*) AS data_files,
       count(*) FILTER ((last_modified <= last_triggered_at) IS NOT true) AS missed_files
FROM landing_manifest
LEFT JOIN calls USING (load_day)
GROUP BY ALL
