SELECT timezone('Asia/Seoul', arrival_ts)::DATE AS arrival_date, partition_no, count(*) AS records,
       count(*) FILTER (verdict <> 'event') AS unreadable_records,
       count(*) FILTER (verdict = 'event') - count(job_id) AS jobless_events,
       count(*) FILTER (verdict = 'event') - count(event_ts) AS unstamped_events,
       count(*) FILTER (arrival_ts > event_ts + INTERVAL 5 MINUTE) AS delayed_events,
       max(epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6 AS max_delay_seconds
FROM control_records
GROUP BY ALL
