SELECT run_id, q.job_id,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
            WHEN started_at IS NULL THEN 'not_started'
            WHEN ready THEN 'released'
            ELSE 'blocked' END AS state,
       started_at, collection_outcome, transform_outcome, analysis_outcome, aggregation_outcome
FROM request_fields q
LEFT JOIN requested_runs USING (run_id)
LEFT JOIN (SELECT * FROM outcomes_per_run WHERE kind = 'requested') USING (run_id)
