SELECT job_id, review_id, product_id, review_date, crawled_at, rating, sentiment, final_price,
       has_content, review_text, load_day
FROM job_reviews
SEMI JOIN requested_jobs USING (job_id)
