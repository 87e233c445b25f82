WITH remaining AS (
    SELECT DISTINCT review_id
    FROM (
        SELECT *, '' AS entered FROM reviews
        UNION ALL
        SELECT *, load_day FROM landed_reviews SEMI JOIN loadable_days USING (load_day)
    ) r
    WHERE NOT EXISTS (FROM loadable_days d WHERE d.load_day = r.yyyymmdd AND d.load_day > r.entered)
)
SELECT r.yyyymmdd AS load_day, count(*) AS deleted_rows,
       count(DISTINCT r.review_id) FILTER (k.review_id IS NULL) AS lost_reviews
FROM reviews r
LEFT JOIN remaining k ON k.review_id = r.review_id
WHERE r.yyyymmdd IN (SELECT load_day FROM loadable_days)
GROUP BY r.yyyymmdd
