SELECT failure_id, replace(task_id, 'wait_', '') AS step,
       concat_ws(chr(10), '🚨 Task Failure',
                 '• DAG: ' || coalesce(dag_id, 'None'),
                 '• Task: ' || coalesce(task_id, 'unknown'),
                 '• Step: ' || coalesce(step, 'None'),
                 '• Job ID: ' || coalesce(job_id, 'None'),
                 '• Run ID: ' || coalesce(run_id, 'None'),
                 '• Try: ' || coalesce(try_number::VARCHAR, 'None'),
                 '• When: '
                     || replace(strftime(timezone('UTC', coalesce(execution_ts, failed_at)),
                                         '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
                     || if(execution_ts IS NULL, '', '+00:00'),
                 '• Logs: ' || coalesce(log_url, 'None')) AS content
FROM task_failures
