SELECT partition_no, msg_offset, job_id, step, arrival_ts,
       place = min(place) OVER (PARTITION BY job_id) AS is_first
FROM control_records
WHERE ending = 'done' AND job_id IN (SELECT job_id FROM job_runs)
