WITH stored AS (
    SELECT job_id, period AS yyyymm, sum(total_reviews)::BIGINT AS total_reviews
    FROM stored_entries
    WHERE grain = 'monthly'
    GROUP BY ALL
), actual AS (
    SELECT * FROM monthly_stats SEMI JOIN stored_documents USING (job_id)
)
SELECT coalesce(s.job_id, a.job_id) AS job_id, coalesce(s.yyyymm, a.yyyymm) AS yyyymm,
       coalesce(s.total_reviews, 0) AS stored_total, coalesce(a.total_reviews, 0) AS actual_total,
       CASE WHEN stored_total = 0 THEN 'missing' WHEN actual_total = 0 THEN 'obsolete'
            ELSE 'changed' END AS drift
FROM stored s
FULL JOIN actual a ON s.job_id = a.job_id AND s.yyyymm IS NOT DISTINCT FROM a.yyyymm
WHERE stored_total <> actual_total
