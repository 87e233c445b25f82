SELECT run_id, w.step, w.job_id, outcome, decided_at,
       'Job ' || coalesce(w.job_id, 'None') || ' failed at ' || w.step || ' step' AS message,
       coalesce(nullif(error_message, ''), payload) AS reason, partition_no, msg_offset, payload
FROM live_retried_waits w
LEFT JOIN control_records USING (place)
WHERE kind = 'live' AND outcome <> 'done'
