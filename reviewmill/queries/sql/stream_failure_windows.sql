SELECT timezone('UTC', date_trunc('hour', timezone('UTC', arrival_ts))) AS window_start, step,
       count(*) AS event_count,
       count(*) FILTER (ending = 'done') AS done_count,
       count(*) FILTER (ending = 'failed') AS failed_count,
       failed_count / nullif(done_count + failed_count, 0) AS failure_share
FROM control_records
WHERE verdict = 'event'
GROUP BY window_start, step
