WITH described AS (
    SELECT job_id, query_timestamp, coalesce(len(monthly_stats), 0)::INT AS monthly_entries,
           coalesce(len(daily_stats), 0)::INT AS daily_entries, monthly_total AS total_reviews
    FROM stored_documents
    JOIN validate_documents USING (job_id)
)
SELECT job_id, total_reviews IS NOT NULL AS found, described.* EXCLUDE (job_id)
FROM requested_jobs
LEFT JOIN described USING (job_id)
