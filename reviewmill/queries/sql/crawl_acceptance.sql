SELECT run_id, try_number, verdict,
       verdict = 'accepted'
           AND row_number() OVER (PARTITION BY run_id, verdict ORDER BY received_at, try_number) = 1
           AS starts_run,
       CASE WHEN starts_run THEN local_text END AS execution_time
FROM crawl_answers
JOIN korean_times ON instant = received_at
