SELECT run_id, step, job_id, outcome,
       'Job ' || coalesce(job_id, 'None') || ' failed at ' || step || ' step' AS message,
       coalesce(nullif(error_message, ''), payload) AS reason
FROM stage_waits
WHERE outcome <> 'done'
