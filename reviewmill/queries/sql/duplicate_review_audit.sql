WITH counted AS (
    SELECT job_id, review_id,
           count(DISTINCT load_day) OVER (PARTITION BY job_id, review_id) AS loads,
           count(DISTINCT job_id) OVER (PARTITION BY review_id) AS jobs
    FROM job_reviews
)
SELECT job_id, count(*) AS total_rows, count(*) - count(review_id) AS unidentified_rows,
       count(DISTINCT review_id) AS distinct_reviews,
       total_rows - unidentified_rows - distinct_reviews AS surplus_rows,
       count(DISTINCT review_id) FILTER (loads > 1) AS reloaded_reviews,
       count(DISTINCT review_id) FILTER (jobs > 1) AS shared_reviews
FROM counted
GROUP BY job_id
