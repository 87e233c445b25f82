SELECT * REPLACE (trim(job_id, ' ') AS job_id) FROM reviews WHERE job_id IS NOT NULL
