SELECT category, floor(rating)::INT AS stars,
       CASE WHEN sentiment = '긍정' THEN 'positive' WHEN sentiment = '부정' THEN 'negative'
            WHEN sentiment = '중립' THEN 'neutral' WHEN sentiment IS NULL THEN 'missing'
            ELSE 'other' END AS label,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY category, stars) AS share
FROM reviews
WHERE rating BETWEEN 1 AND 5
GROUP BY category, stars, label
