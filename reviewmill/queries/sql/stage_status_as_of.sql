SELECT run_id, step, job_id,
       CASE WHEN arrival_ts <= as_of THEN outcome
            WHEN deadline >= as_of THEN 'pending'
            ELSE 'timed_out' END AS outcome,
       deadline
FROM (SELECT *, TIMESTAMPTZ '2025-04-27 23:01:30+00' AS as_of FROM stage_waits)
WHERE started_at <= as_of
