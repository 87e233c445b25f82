SELECT r.run_id, r.job_id, k.local_text AS execution_time, h.execution_time AS copy_completion_time,
       h.source_dag, 'pipeline_completed' AS trigger_point, false AS redshift_copy_completed
FROM load_handoffs h
JOIN job_runs r ON r.run_id = h.dag_run_id
JOIN korean_times k ON k.instant = r.logical_ts
