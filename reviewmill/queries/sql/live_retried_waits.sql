-- The live waits under the retry, each with the place of its last failure in the topic.
WITH first_tries AS (
    SELECT *, decided_at + INTERVAL 5 MINUTE AS begins
    FROM decided_waits
    WHERE kind IN ('live', 'live requested')
), second_tries AS (
    SELECT w.kind, w.run_id, w.step, e.ending, e.arrival_ts, e.place
    FROM first_tries w
    JOIN control_records e USING (job_id, step)
    WHERE e.ending IS NOT NULL AND w.outcome <> 'done'
      AND if(w.outcome = 'failed', e.place > w.place, e.arrival_ts > w.deadline)
      AND e.arrival_ts <= w.begins + to_seconds(w.timeout_s)
      AND (e.ending = 'failed' OR e.event_ts IS NULL OR e.event_ts >= w.started_at)
    QUALIFY row_number() OVER (PARTITION BY w.kind, w.run_id, w.step ORDER BY e.place) = 1
)
SELECT kind, run_id, step, job_id, w.outcome AS first_outcome,
       if(w.outcome = 'done', 1, 2) AS tries,
       if(w.outcome = 'done', 'done', coalesce(s.ending, 'timed_out')) AS outcome,
       CASE WHEN w.outcome = 'done' THEN w.decided_at
            WHEN s.ending IS NULL THEN begins + to_seconds(timeout_s)
            ELSE greatest(begins, s.arrival_ts) END AS decided_at,
       CASE WHEN s.ending = 'failed' THEN s.place WHEN w.outcome = 'failed' THEN w.place END AS place
FROM first_tries w
LEFT JOIN second_tries s USING (kind, run_id, step)
