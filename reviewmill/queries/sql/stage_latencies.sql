-- The exact seconds from each run's start to the next done of each step, however late.
SELECT r.run_id, r.started_at, e.step,
       (epoch_us(min(e.arrival_ts)) - epoch_us(r.started_at)) / 1e6 AS seconds
FROM job_runs r
JOIN control_records e ON e.job_id = r.job_id AND e.ending = 'done' AND e.arrival_ts >= r.started_at
GROUP BY r.run_id, r.started_at, e.step
