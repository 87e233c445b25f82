-- The instants that jobs write in Korean time, with their local date and ISO text.
WITH instants AS (
    SELECT received_at AS instant FROM crawl_responses
    UNION SELECT unnest([logical_ts, started_at]) FROM job_runs
)
SELECT instant, timezone('Asia/Seoul', instant) AS wall_clock, wall_clock::DATE AS local_date,
       replace(strftime(wall_clock, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+09:00'
           AS local_text
FROM instants
