WITH second_tries AS (
    SELECT w.run_id, w.step, arg_min(e.ending, e.place) AS outcome
    FROM (SELECT *, decided_at + INTERVAL 5 MINUTE AS begins FROM stage_waits) w
    JOIN control_records e USING (job_id, step)
    WHERE e.ending IS NOT NULL
      AND if(w.outcome = 'failed', e.place > w.place, e.arrival_ts > w.deadline)
      AND e.arrival_ts <= w.begins + to_seconds(w.timeout_s)
      AND (e.ending = 'failed' OR e.event_ts IS NULL OR e.event_ts >= w.started_at
           OR e.event_ts >= greatest(e.arrival_ts, w.begins) - INTERVAL 5 MINUTE)
    GROUP BY ALL
)
SELECT run_id, step, job_id, w.outcome AS first_outcome, if(w.outcome = 'done', 1, 2) AS tries,
       if(w.outcome = 'done', 'done', coalesce(s.outcome, 'timed_out')) AS outcome
FROM stage_waits w
LEFT JOIN second_tries s USING (run_id, step)
