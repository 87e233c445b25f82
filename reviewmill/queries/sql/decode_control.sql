SELECT partition_no, msg_offset, arrival_ts, verdict, job_id, step, status, event_ts, error_message
FROM control_records
