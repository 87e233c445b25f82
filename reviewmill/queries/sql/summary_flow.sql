WITH requests AS (
    SELECT trigger_id,
           struct_pack(job_id := coalesce(job_id, 'unknown'),
                       execution_time := coalesce(execution_time, clock),
                       copy_completion_time := coalesce(copy_completion_time, clock),
                       source_dag := coalesce(source_dag, 'unknown'),
                       trigger_point := coalesce(trigger_point, 'unknown'),
                       redshift_copy_completed := coalesce(redshift_copy_completed, false),
                       request_type := 'overall_summary',
                       "timestamp" := clock,
                       status := 'requested') AS request
    FROM (SELECT *, '2025-05-01T00:00:00' AS clock FROM summary_triggers)
)
SELECT * RENAME ("timestamp" AS requested_at)
FROM (
    SELECT trigger_id, 'overall-summary-request-topic' AS topic, request.job_id AS msg_key,
           unnest(request), to_json(request)::VARCHAR AS msg_value
    FROM requests
)
