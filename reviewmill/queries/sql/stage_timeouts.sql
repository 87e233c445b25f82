SELECT run_id, step, job_id, deadline,
       (SELECT min(e.arrival_ts) FROM control_records e
        WHERE e.job_id = w.job_id AND e.step = w.step AND e.ending = 'done'
          AND e.arrival_ts > w.deadline) AS late_done_at
FROM stage_waits w
WHERE outcome = 'timed_out'
