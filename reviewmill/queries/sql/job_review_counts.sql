SELECT job_id, count(load_day) AS cnt
FROM requested_jobs
LEFT JOIN job_reviews USING (job_id)
GROUP BY job_id
