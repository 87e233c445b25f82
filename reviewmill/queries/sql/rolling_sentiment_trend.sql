SELECT DISTINCT job_id, review_date,
       count(*) OVER this_week AS week_reviews,
       avg(rating) OVER this_week AS week_avg_rating,
       avg(if(sentiment = '부정', 1, 0)) OVER this_week AS week_negative_share,
       avg(if(sentiment = '부정', 1, 0)) OVER week_before AS previous_negative_share
FROM job_reviews
WHERE review_date IS NOT NULL
WINDOW this_week AS (PARTITION BY job_id ORDER BY review_date
                     RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
       week_before AS (PARTITION BY job_id ORDER BY review_date
                       RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
