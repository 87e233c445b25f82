SELECT run_id, partition_no, msg_offset, job_id, step, arrival_ts,
       arrival_ts < started_at AS before_start,
       coalesce(nullif(error_message, ''), payload) AS reason
FROM job_runs
JOIN control_records USING (job_id)
JOIN stage_limits USING (step)
WHERE ending = 'failed'
