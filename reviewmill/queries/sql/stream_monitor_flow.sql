WITH per_run AS (
    SELECT run_id,
           max(decided_at) FILTER (step = 'aggregation' AND outcome = 'done') AS released_at,
           list(step ORDER BY stage_no) FILTER (tries = 2) AS retried,
           list(step ORDER BY stage_no) FILTER (outcome <> 'done') AS alerted
    FROM live_retried_waits
    JOIN stage_limits USING (step)
    WHERE kind = 'live requested'
    GROUP BY run_id
)
SELECT run_id, job_id,
       CASE WHEN started_at IS NULL THEN m.state WHEN released_at IS NULL THEN 'blocked'
            ELSE 'released' END AS state,
       started_at, released_at, coalesce(retried, []) AS retried_steps,
       coalesce(alerted, []) AS alerted_steps
FROM monitor_flow m
LEFT JOIN per_run USING (run_id)
