WITH sides AS (
    SELECT load_day, job_id, review_id, true AS landed FROM landed_reviews
    UNION ALL
    SELECT load_day, job_id, review_id, false FROM reviews
)
SELECT load_day, trim(job_id, ' ') AS job_id,
       count(*) FILTER (landed) AS landed_rows,
       count(*) FILTER (NOT landed) AS stored_rows,
       count(DISTINCT review_id) - count(DISTINCT review_id) FILTER (NOT landed) AS missing_reviews,
       count(DISTINCT review_id) - count(DISTINCT review_id) FILTER (landed) AS extra_reviews
FROM sides
SEMI JOIN landing_manifest USING (load_day)
GROUP BY ALL
