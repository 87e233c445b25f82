-- Every kind of wait, joined with all events of its job and step to find the one that ends it.
WITH staged AS (
    SELECT run_id, job_id, started_at, step, timeout_s, documented_timeout_s
    FROM job_runs, stage_limits
), waits AS (
    SELECT unnest(['coded', 'live']) AS kind, run_id, job_id, started_at, step, timeout_s
    FROM staged
    UNION ALL
    SELECT 'documented', run_id, job_id, started_at, step, documented_timeout_s FROM staged
    UNION ALL
    SELECT unnest(['requested', 'live requested']), run_id, job_id, started_at, step, timeout_s
    FROM requested_runs, stage_limits
    UNION ALL
    SELECT unnest(['summary', 'live summary']), trigger_id::VARCHAR, job_id, logical_ts,
           'summary', 1800
    FROM summary_triggers
)
SELECT w.*, w.started_at + to_seconds(w.timeout_s) AS deadline,
       coalesce(e.ending, 'timed_out') AS outcome,
       if(e.ending IS NULL, deadline, greatest(e.arrival_ts, w.started_at)) AS decided_at,
       e.partition_no, e.msg_offset, e.arrival_ts, e.place, e.payload, e.error_message
FROM waits w
LEFT JOIN control_records e
       ON e.job_id = w.job_id AND e.step = w.step AND e.ending IS NOT NULL
      AND e.arrival_ts <= w.started_at + to_seconds(w.timeout_s)
      AND (w.kind NOT LIKE 'live%' OR e.arrival_ts >= w.started_at - INTERVAL 24 HOUR)
      AND (w.kind LIKE '%summary' OR e.ending = 'failed' OR e.event_ts IS NULL
           OR e.event_ts >= w.started_at
           OR e.event_ts >= greatest(e.arrival_ts, w.started_at) - INTERVAL 5 MINUTE)
QUALIFY row_number() OVER (PARTITION BY w.kind, w.run_id, w.step ORDER BY e.place) = 1
