WITH entries AS (
    SELECT *, lag(period) OVER (PARTITION BY job_id, grain ORDER BY entry_no) AS previous
    FROM stored_entries
)
SELECT job_id, count(entry_no) > 0 AS accepted,
       coalesce(sum(total_reviews) FILTER (grain = 'monthly'), 0)::BIGINT AS monthly_total,
       coalesce(sum(total_reviews) FILTER (grain = 'daily'), 0)::BIGINT AS daily_total,
       monthly_total = daily_total AS totals_agree,
       count(*) FILTER (entry_no > 1 AND (previous IS NULL OR period <= previous)) = 0 AS in_order
FROM stored_documents
LEFT JOIN entries USING (job_id)
GROUP BY job_id
