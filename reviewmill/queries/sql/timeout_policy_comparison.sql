SELECT step, coded.outcome AS coded_outcome, documented.outcome AS documented_outcome,
       count(*) AS runs
FROM stage_waits coded
JOIN decided_waits documented USING (run_id, step)
WHERE documented.kind = 'documented'
GROUP BY ALL
