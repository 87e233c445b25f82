SELECT job_id, yyyymmdd,
       (row_number() OVER (PARTITION BY job_id ORDER BY yyyymmdd NULLS LAST))::INT AS period_no,
       count(*) AS total_reviews,
       avg(rating) AS avg_rating,
       count(*) FILTER (sentiment = '긍정') AS positive_reviews,
       count(*) FILTER (sentiment = '부정') AS negative_reviews,
       count(*) FILTER (sentiment = '중립') AS neutral_reviews
FROM job_reviews
GROUP BY job_id, yyyymmdd
