WITH released AS (
    SELECT w.run_id, coalesce(e.ending, 'timed_out') AS answer,
           greatest(e.arrival_ts, w.decided_at) AS answered_at,
           strftime(timezone('Asia/Seoul', w.started_at), '%Y%m%d') AS load_day
    FROM decided_waits w
    LEFT JOIN control_records e
           ON e.job_id = w.job_id AND e.step = 'summary' AND e.ending IS NOT NULL
          AND e.arrival_ts <= w.decided_at + INTERVAL 30 MINUTE
    WHERE w.kind = 'requested' AND w.step = 'aggregation' AND w.outcome = 'done'
    QUALIFY row_number() OVER (PARTITION BY w.run_id ORDER BY e.place) = 1
)
SELECT timezone('Asia/Seoul', logical_ts)::DATE AS request_date, count(*) AS requests,
       count(*) FILTER (state = 'rejected') AS rejected_runs,
       count(*) FILTER (state = 'not_started') AS not_started_runs,
       count(*) FILTER (state = 'blocked') AS blocked_runs,
       count(*) FILTER (state = 'released') AS released_runs,
       count(*) FILTER (within_budget) AS loaded_runs,
       count(*) FILTER (state = 'released' AND within_budget IS NULL) AS skipped_runs,
       count(*) FILTER (NOT within_budget) AS over_budget_runs,
       count(*) FILTER (answer = 'done') AS summary_done_runs,
       count(*) FILTER (answer = 'failed') AS summary_failed_runs,
       count(*) FILTER (answer = 'timed_out') AS summary_timed_out_runs,
       count(*) FILTER (within_budget AND answer = 'done') AS completed_runs,
       avg((epoch_us(answered_at) - epoch_us(logical_ts)) / 1e6)
           FILTER (within_budget AND answer = 'done') AS avg_completion_seconds
FROM crawl_requests
JOIN monitor_flow USING (run_id)
LEFT JOIN released USING (run_id)
LEFT JOIN load_error_budget USING (load_day)
GROUP BY request_date
