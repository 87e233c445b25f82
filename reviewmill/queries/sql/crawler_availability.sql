SELECT local_date AS answer_date, count(*) AS answers,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'busy') AS busy,
       count(*) FILTER (verdict = 'http_error') AS http_error,
       count(*) FILTER (verdict = 'no_answer') AS no_answer,
       count(*) FILTER (verdict = 'not_object') AS not_object,
       accepted / answers AS accepted_share
FROM crawl_answers
JOIN korean_times ON instant = received_at
GROUP BY local_date
