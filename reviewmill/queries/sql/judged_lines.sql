-- Every line of a data file, with its verdict and its non-blank values as text.
WITH lines AS (
    SELECT object_key, line_no, load_day, text, kind, fields,
           map_from_entries(list_filter(
               list_transform(map_entries(fields), lambda field: (field.key, field.value ->> '$')),
               lambda field: regexp_matches(field[2], '[^ \t-\r]'))) AS filled
    FROM landing_lines
    JOIN landing_keys USING (object_key)
    JOIN json_values ON source = 'landing' AND raw = raw_line
    WHERE load_day IS NOT NULL
)
SELECT *,
       list_filter(
           ['year', 'rating', 'review_count', 'final_price', 'has_content', 'review_help_count',
            'day', 'is_coupang_trial', 'month', 'sales_price', 'is_empty_review', 'quarter'],
           lambda name: filled[name] IS NOT NULL AND CASE
               WHEN name IN ('has_content', 'is_coupang_trial', 'is_empty_review')
                   THEN filled[name] NOT IN ('true', 'false', '1', '0')
               WHEN NOT regexp_full_match(filled[name], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   THEN true
               WHEN name = 'rating' THEN isfinite(try_cast(filled[name] AS DOUBLE)) IS NOT true
               WHEN name LIKE '%price' THEN try_cast(filled[name] AS DECIMAL(18, 2)) IS NULL
               ELSE regexp_matches(filled[name], '[.eE]') OR try_cast(filled[name] AS INT) IS NULL
           END)[1] AS bad_column,
       CASE WHEN NOT regexp_matches(text, '[^ \t-\r]') THEN 'blank'
            WHEN kind = 'OBJECT' AND bad_column IS NULL THEN 'good'
            ELSE 'malformed' END AS verdict
FROM lines
