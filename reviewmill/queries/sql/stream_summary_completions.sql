SELECT try_cast(run_id AS BIGINT) AS trigger_id, job_id, outcome, decided_at
FROM decided_waits
WHERE kind = 'live summary'
