SELECT DISTINCT coalesce(job_id, 'unknown') AS job_id FROM load_triggers
