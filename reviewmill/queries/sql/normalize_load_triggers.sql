SELECT trigger_id, coalesce(job_id, 'unknown') AS job_id,
       coalesce(source_dag, 'unknown') AS source_dag, execution_time,
       coalesce(instant, logical_ts) AS execution_ts,
       strftime(if(coalesce(execution_time, '') = '', timezone('UTC', logical_ts)::DATE,
                   written_date), '%Y%m%d') AS load_day,
       load_day IS NULL AS rejected
FROM load_triggers
LEFT JOIN written_times ON is_iso AND text = execution_time
