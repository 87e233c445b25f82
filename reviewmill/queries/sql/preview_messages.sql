SELECT partition_no, msg_offset, arrival_ts,
       coalesce(payload, 'None')[:1000] AS preview,
       length(coalesce(payload, 'None'))::INT AS char_count,
       char_count > 1000 AS truncated
FROM control_records
