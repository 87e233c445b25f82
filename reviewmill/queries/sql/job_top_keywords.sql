WITH mentioned AS (
    SELECT job_id, sentiment,
           unnest(list_distinct(list_transform(
               list_filter(json_extract(value, '$[*]'), lambda item: json_type(item) = 'VARCHAR'),
               lambda item: (item ->> '$')))) AS keyword
    FROM job_reviews
    JOIN json_values ON source = 'keywords' AND raw = encode(keywords) AND kind = 'ARRAY'
    WHERE sentiment IN ('긍정', '부정', '중립')
)
SELECT job_id, sentiment,
       (row_number() OVER (PARTITION BY job_id, sentiment ORDER BY count(*) DESC, keyword))::INT
           AS keyword_rank,
       keyword, count(*) AS mentions
FROM mentioned
WHERE keyword <> ''
GROUP BY job_id, sentiment, keyword
QUALIFY keyword_rank <= 5
