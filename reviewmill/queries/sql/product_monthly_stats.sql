WITH latest AS (
    SELECT * FROM reviews
    WHERE product_id IS NOT NULL AND review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, review_id
        ORDER BY crawled_at DESC NULLS LAST, load_day DESC NULLS LAST, yyyymm DESC NULLS LAST,
                 rating DESC NULLS LAST, sentiment DESC NULLS LAST) = 1
)
SELECT product_id, yyyymm,
       count(*) AS total_reviews,
       avg(rating) AS avg_rating,
       count(*) FILTER (sentiment = '긍정') AS positive_reviews,
       count(*) FILTER (sentiment = '부정') AS negative_reviews,
       count(*) FILTER (sentiment = '중립') AS neutral_reviews
FROM latest
GROUP BY ALL
