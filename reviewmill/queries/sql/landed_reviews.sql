-- The well-formed lines as rows of the review table.
SELECT filled['review_id'] AS review_id,
       filled['sentiment'] AS sentiment,
       filled['keywords'] AS keywords,
       try_cast(filled['year'] AS INT) AS year,
       try_cast(filled['rating'] AS DOUBLE) AS rating,
       filled['weekday'] AS weekday,
       try_cast(filled['review_count'] AS INT) AS review_count,
       filled['title'] AS title,
       crawled.instant AS crawled_at,
       try_cast(filled['final_price'] AS DECIMAL(18, 2)) AS final_price,
       filled['has_content'] IN ('true', '1') AS has_content,
       filled['product_id'] AS product_id,
       try_cast(filled['review_help_count'] AS INT) AS review_help_count,
       filled['clean_text'] AS clean_text,
       try_cast(filled['day'] AS INT) AS day,
       filled['summary'] AS summary,
       filled['is_coupang_trial'] IN ('true', '1') AS is_coupang_trial,
       reviewed.written_date AS review_date,
       try_cast(filled['month'] AS INT) AS month,
       filled['job_id'] AS job_id,
       filled['yyyymmdd'] AS yyyymmdd,
       try_cast(filled['sales_price'] AS DECIMAL(18, 2)) AS sales_price,
       filled['is_empty_review'] IN ('true', '1') AS is_empty_review,
       filled['review_text'] AS review_text,
       filled['yyyymm'] AS yyyymm,
       try_cast(filled['quarter'] AS INT) AS quarter,
       filled['category'] AS category,
       load_day
FROM judged_lines
LEFT JOIN written_times crawled ON crawled.text = filled['crawled_at']
LEFT JOIN written_times reviewed ON reviewed.text = filled['review_date']
WHERE verdict = 'good'
