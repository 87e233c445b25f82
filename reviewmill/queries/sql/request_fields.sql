SELECT run_id, logical_ts,
       strings['job_id'] AS job_id,
       strings['url'] AS url,
       strings['product_id'] AS product_id,
       CASE WHEN json_type(fields['review_cnt']) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(fields['review_cnt'] AS INT) END AS review_cnt,
       CASE WHEN json_type(fields['url_list']) = 'ARRAY'
            THEN json_extract_string(fields['url_list'], '$[*]') END AS url_list,
       CASE WHEN len(url_list) = 0 THEN 'empty_url_list'
            WHEN url_list IS NULL AND coalesce(url, '') = '' THEN 'missing_url' END AS reject_reason
FROM crawl_requests
LEFT JOIN json_strings ON source = 'conf' AND raw = encode(conf)
