SELECT local_date AS run_date, step, count(*) AS runs,
       count(*) FILTER (outcome = 'done') AS done_runs,
       count(*) FILTER (outcome = 'failed') AS failed_runs,
       count(*) FILTER (outcome = 'timed_out') AS timed_out_runs,
       avg((epoch_us(decided_at) - epoch_us(started_at)) / 1e6) FILTER (outcome = 'done')
           AS avg_done_seconds
FROM stage_waits
JOIN korean_times ON instant = started_at
GROUP BY ALL
