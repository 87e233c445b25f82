-- The runs that the monitor starts from valid requests.
SELECT run_id, job_id, min(received_at) AS started_at
FROM request_fields
JOIN crawl_answers USING (run_id)
WHERE reject_reason IS NULL AND verdict = 'accepted'
GROUP BY ALL
