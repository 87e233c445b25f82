SELECT run_id, step, job_id, outcome, decided_at FROM decided_waits WHERE kind = 'live'
