WITH counted AS (
    SELECT *,
           try_cast(fields['processed']::VARCHAR AS DOUBLE) AS processed,
           try_cast(fields['total']::VARCHAR AS DOUBLE) AS total
    FROM control_records
    WHERE job_id IS NOT NULL AND step IS NOT NULL
), hits AS (
    SELECT *, if(ending = 'failed', 'fail', 'match') AS ruling
    FROM counted
    WHERE ending = 'failed' OR (total > 0 AND 2 * processed >= total)
    QUALIFY place = min(place) OVER (PARTITION BY job_id, step)
)
SELECT job_id, step, coalesce(h.ruling, 'none') AS verdict, h.partition_no, h.msg_offset,
       h.arrival_ts, count(*) FILTER (h.place IS NULL OR m.place < h.place) AS skipped
FROM counted m
LEFT JOIN hits h USING (job_id, step)
GROUP BY ALL
