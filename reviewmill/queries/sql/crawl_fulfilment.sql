WITH latest AS (
    SELECT job_id, run_id, review_cnt AS requested
    FROM request_fields
    WHERE job_id IS NOT NULL AND url <> '' AND url_list IS NULL AND review_cnt > 0
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY logical_ts DESC, run_id DESC) = 1
)
SELECT job_id, run_id, requested, count(DISTINCT review_id) AS collected,
       greatest(requested - collected, 0) AS shortfall
FROM latest
LEFT JOIN job_reviews USING (job_id)
GROUP BY job_id, run_id, requested
