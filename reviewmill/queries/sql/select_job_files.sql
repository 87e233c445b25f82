SELECT run_id, object_key, job_id, load_day, size_bytes
FROM job_runs
JOIN file_job_ids USING (job_id)
JOIN landing_objects USING (object_key)
WHERE job_id <> 'unknown' AND last_modified >= started_at
