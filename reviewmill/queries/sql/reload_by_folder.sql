SELECT load_day, trim(job_id, ' ') AS job_id, count(*) AS row_count, avg(rating) AS avg_rating,
       reloaded
FROM (
    SELECT *, false AS reloaded FROM reviews ANTI JOIN loadable_days USING (load_day)
    UNION ALL
    SELECT *, true FROM landed_reviews SEMI JOIN loadable_days USING (load_day)
)
GROUP BY ALL
