SELECT (4 - bit_count(grouping(category, year, quarter, month)))::INT AS depth,
       category, year, quarter, month,
       count(*) AS total_reviews,
       avg(rating) AS avg_rating,
       count(*) FILTER (sentiment = '긍정') AS positive_reviews,
       count(*) FILTER (sentiment = '부정') AS negative_reviews,
       count(*) FILTER (sentiment = '중립') AS neutral_reviews
FROM reviews
GROUP BY ROLLUP (category, year, quarter, month)
HAVING count(*) > 0
