WITH known AS (
    SELECT job_id FROM job_runs WHERE job_id IS NOT NULL
    UNION SELECT job_id FROM request_fields WHERE job_id IS NOT NULL
)
SELECT job_id, count(*) AS event_count, min(arrival_ts) AS first_arrival,
       max(arrival_ts) AS last_arrival, trim(job_id, ' ') IN (FROM known) AS known_if_trimmed
FROM control_records
WHERE job_id IS NOT NULL AND job_id NOT IN (FROM known)
GROUP BY job_id
