-- The stored documents, one row per list entry.
SELECT * RENAME (yyyymm AS period)
FROM (
    SELECT job_id, 'monthly' AS grain, generate_subscripts(monthly_stats, 1)::INT AS entry_no,
           unnest(monthly_stats, recursive := true)
    FROM stored_documents
    UNION ALL
    SELECT job_id, 'daily', generate_subscripts(daily_stats, 1)::INT,
           unnest(daily_stats, recursive := true)
    FROM stored_documents
)
