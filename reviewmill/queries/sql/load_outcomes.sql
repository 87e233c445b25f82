WITH days AS (
    SELECT load_day FROM loadable_days SEMI JOIN normalize_load_triggers USING (load_day)
), present AS (
    SELECT DISTINCT trim(job_id, ' ') AS job_id
    FROM (
        SELECT *, '' AS entered FROM reviews
        UNION ALL
        SELECT *, load_day FROM landed_reviews SEMI JOIN days USING (load_day)
    ) r
    WHERE NOT EXISTS (FROM days d WHERE d.load_day = r.yyyymmdd AND d.load_day > r.entered)
)
SELECT trigger_id, dag_run_id, n.source_dag, n.job_id, load_day,
       CASE WHEN within_budget THEN 'loaded' WHEN NOT within_budget THEN 'over_budget'
            WHEN NOT rejected THEN 'skipped' END AS load_status,
       CASE WHEN rejected THEN 'invalid_time' WHEN NOT within_budget THEN 'over_budget'
            WHEN p.job_id IS NULL THEN 'empty_document' END AS failure
FROM normalize_load_triggers n
JOIN load_triggers USING (trigger_id)
LEFT JOIN load_error_budget USING (load_day)
LEFT JOIN present p ON p.job_id = n.job_id
