SELECT job_id, 'monthly' AS grain, period_no AS entry_no, yyyymm AS period,
       * EXCLUDE (job_id, period_no, yyyymm)
FROM monthly_stats
UNION ALL
SELECT job_id, 'daily', period_no, yyyymmdd, * EXCLUDE (job_id, period_no, yyyymmdd)
FROM daily_stats
