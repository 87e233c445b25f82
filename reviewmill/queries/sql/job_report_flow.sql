WITH periods AS (
    SELECT trim(job_id, ' ') AS job, yyyymm, yyyymmdd, grouping(yyyymm) = 0 AS is_month,
           count(*) AS total_reviews, avg(rating) AS avg_rating,
           count(*) FILTER (sentiment = '긍정') AS positive_reviews,
           count(*) FILTER (sentiment = '부정') AS negative_reviews,
           count(*) FILTER (sentiment = '중립') AS neutral_reviews
    FROM (
        SELECT * FROM reviews ANTI JOIN loadable_days USING (load_day)
        UNION ALL
        SELECT * FROM landed_reviews SEMI JOIN loadable_days USING (load_day)
    )
    GROUP BY GROUPING SETS ((job, yyyymm), (job, yyyymmdd))
), built AS (
    SELECT job AS job_id, (sum(total_reviews) FILTER (is_month))::BIGINT AS total,
           list(struct_pack(yyyymm, total_reviews, avg_rating, positive_reviews, negative_reviews,
                            neutral_reviews) ORDER BY yyyymm) FILTER (is_month) AS months,
           list(struct_pack(yyyymmdd, total_reviews, avg_rating, positive_reviews, negative_reviews,
                            neutral_reviews) ORDER BY yyyymmdd) FILTER (NOT is_month) AS days
    FROM periods
    WHERE job IN (SELECT job_id FROM requested_jobs)
    GROUP BY job
)
SELECT j.job_id, coalesce(total, 0) AS cnt,
       CASE WHEN total IS NULL THEN 'refused' WHEN s.job_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action,
       s.query_timestamp AS previous_timestamp,
       if(total IS NULL, s.query_timestamp, '2025-05-01T00:00:00') AS query_timestamp,
       coalesce(months, s.monthly_stats) AS monthly_stats,
       coalesce(days, s.daily_stats) AS daily_stats,
       (SELECT count(*) FROM (SELECT job_id FROM built UNION SELECT job_id FROM stored_documents))
           AS store_documents
FROM requested_jobs j
LEFT JOIN built b ON b.job_id = j.job_id
LEFT JOIN stored_documents s ON s.job_id = j.job_id
