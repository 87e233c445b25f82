SELECT kind, run_id, job_id,
       max(outcome) FILTER (step = 'collection') AS collection_outcome,
       max(outcome) FILTER (step = 'transform') AS transform_outcome,
       max(outcome) FILTER (step = 'analysis') AS analysis_outcome,
       max(outcome) FILTER (step = 'aggregation') AS aggregation_outcome,
       aggregation_outcome = 'done' AS ready,
       bool_and(outcome = 'done') AS all_done
FROM decided_waits
GROUP BY kind, run_id, job_id
