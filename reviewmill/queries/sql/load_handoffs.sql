SELECT run_id AS dag_run_id, job_id, local_text AS execution_time, 'monitor_flow' AS source_dag,
       'call_crawler' AS trigger_point
FROM stage_waits
JOIN korean_times ON instant = started_at
WHERE step = 'aggregation' AND outcome = 'done'
