WITH open_at AS (
    SELECT s.step, s.started_at, count(w.run_id) AS waits
    FROM (SELECT DISTINCT step, started_at FROM stage_waits) s
    LEFT JOIN stage_waits w
           ON w.step = s.step AND w.started_at <= s.started_at AND s.started_at < w.decided_at
    GROUP BY ALL
)
SELECT local_date AS run_date, step, waits AS peak_open, started_at AS peak_at
FROM open_at
JOIN korean_times ON instant = started_at
QUALIFY row_number() OVER (PARTITION BY local_date, step ORDER BY waits DESC, started_at) = 1
