WITH calls AS (
    SELECT run_id, '/crawl/product_multi' AS endpoint, url_list,
           json_object('url_list', url_list, 'job_id', job_id) AS body
    FROM request_fields
    WHERE reject_reason IS NULL AND url_list IS NOT NULL
    UNION ALL BY NAME
    SELECT run_id, '/crawl/product_one' AS endpoint, url, coalesce(review_cnt, 0) AS wanted,
           nullif(product_id, '') AS product,
           if(product IS NULL,
              json_object('url', url, 'job_id', job_id, 'review_cnt', wanted),
              json_object('url', url, 'job_id', job_id, 'review_cnt', wanted, 'product_id', product)
           ) AS body
    FROM request_fields
    WHERE reject_reason IS NULL AND url_list IS NULL
)
SELECT run_id, r.job_id, if(r.url_list IS NULL, 'single', 'multi') AS crawler_type, r.reject_reason,
       c.endpoint, c.url_list, c.url, c.wanted AS review_cnt, c.product AS product_id,
       c.body::VARCHAR AS body
FROM request_fields r
LEFT JOIN calls c USING (run_id)
