WITH monthly AS (
    SELECT job_id,
           list(struct_pack(yyyymm, total_reviews, avg_rating, positive_reviews, negative_reviews,
                            neutral_reviews) ORDER BY period_no) AS entries
    FROM monthly_stats
    GROUP BY job_id
), daily AS (
    SELECT job_id,
           list(struct_pack(yyyymmdd, total_reviews, avg_rating, positive_reviews, negative_reviews,
                            neutral_reviews) ORDER BY period_no) AS entries
    FROM daily_stats
    GROUP BY job_id
)
SELECT job_id, '2025-05-01T00:00:00' AS query_timestamp,
       coalesce(monthly.entries, []) AS monthly_stats, coalesce(daily.entries, []) AS daily_stats,
       monthly.entries IS NOT NULL AS accepted
FROM requested_jobs
LEFT JOIN monthly USING (job_id)
LEFT JOIN daily USING (job_id)
