WITH released AS (
    SELECT job_id, load_day
    FROM decided_waits
    JOIN korean_times ON instant = started_at
    LEFT JOIN loadable_days ON load_day = strftime(local_date, '%Y%m%d')
    WHERE kind = 'live' AND step = 'aggregation' AND outcome = 'done'
), jobs AS (
    SELECT job_id, count(*) AS summary_requests, count(DISTINCT load_day) AS reloaded_days
    FROM released
    GROUP BY job_id
), final_counts AS (
    SELECT trim(job_id, ' ') AS job_id, count(*) AS total, count(DISTINCT [yyyymm]) AS months,
           count(DISTINCT [yyyymmdd]) AS days
    FROM (
        SELECT * FROM reviews ANTI JOIN released USING (load_day)
        UNION ALL
        SELECT * FROM landed_reviews SEMI JOIN released USING (load_day)
    )
    GROUP BY ALL
)
SELECT job_id, summary_requests, reloaded_days, coalesce(total, 0) AS total_reviews,
       coalesce(months, 0)::INT AS monthly_entries, coalesce(days, 0)::INT AS daily_entries
FROM jobs
LEFT JOIN final_counts USING (job_id)
