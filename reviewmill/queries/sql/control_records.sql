SELECT m.partition_no, m.msg_offset, m.arrival_ts,
       CASE WHEN j.kind = 'OBJECT' THEN 'event' WHEN j.kind IS NOT NULL THEN 'rejected'
            ELSE 'skipped' END AS verdict,
       j.strings['job_id'] AS job_id,
       j.strings['step'] AS step,
       lower(j.strings['status']) AS status,
       t.instant AS event_ts,
       j.strings['error_message'] AS error_message,
       j.text AS payload,
       j.fields,
       CASE WHEN status = 'done' THEN 'done'
            WHEN status IN ('fail', 'failed', 'error') THEN 'failed' END AS ending,
       row_number() OVER (ORDER BY m.arrival_ts, m.partition_no, m.msg_offset) AS place
FROM control_messages m
LEFT JOIN json_strings j ON j.source = 'control' AND j.raw = m.msg_value
LEFT JOIN written_times t ON t.is_iso AND t.text = j.strings['timestamp']
