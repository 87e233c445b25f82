SELECT run_id, step, job_id, outcome, decided_at, partition_no, msg_offset, payload
FROM stage_waits
