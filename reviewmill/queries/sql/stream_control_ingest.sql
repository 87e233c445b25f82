SELECT partition_no, msg_offset, arrival_ts, job_id, step, status, event_ts, error_message, payload
FROM control_records
WHERE verdict = 'event'
