SELECT run_id, step, job_id, deadline,
       'Job ' || coalesce(job_id, 'None') || ' failed at ' || step || ' step' AS message
FROM decided_waits
WHERE kind = 'live' AND outcome = 'timed_out'
