-- The exact counts that the sketches estimate.
SELECT load_day, count(*) AS row_count, count(DISTINCT review_id) AS distinct_reviews,
       (SELECT count(DISTINCT review_id) FROM reviews earlier WHERE earlier.load_day <= r.load_day)
           AS distinct_reviews_to_date
FROM reviews r
GROUP BY load_day
