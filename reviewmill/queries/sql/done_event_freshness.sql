SELECT run_id, partition_no, msg_offset, job_id, step, event_ts,
       greatest(arrival_ts, started_at) AS observed_at,
       CASE WHEN event_ts IS NULL THEN 'unstamped'
            WHEN event_ts >= started_at THEN 'after_start'
            WHEN event_ts >= observed_at - INTERVAL 5 MINUTE THEN 'in_grace'
            ELSE 'stale' END AS freshness
FROM job_runs
JOIN control_records USING (job_id)
JOIN stage_limits USING (step)
WHERE ending = 'done'
