SELECT DISTINCT run_id, try_number, received_at,
       CASE WHEN response_code IS NULL THEN 'no_answer'
            WHEN response_code >= 400 THEN 'http_error'
            WHEN kind <> 'OBJECT' THEN 'not_object'
            WHEN strings['status'] = 'processing' THEN 'busy'
            ELSE 'accepted' END AS verdict
FROM crawl_responses
LEFT JOIN json_strings ON source = 'body' AND raw = encode(body)
