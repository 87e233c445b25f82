-- Every distinct valid time text: whether it is ISO, the date as written, and the instant.
WITH texts AS (
    SELECT execution_time AS text FROM load_triggers
    UNION
    SELECT unnest([fields['timestamp'], fields['review_date'], fields['crawled_at']]) ->> '$'
    FROM json_values
), shaped AS (
    SELECT text,
           regexp_full_match(text,
               '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?|\d{8}(T\d{6})?'
           ) AS is_iso,
           regexp_extract(text, '[+-]\d\d:\d\d$') AS zone,
           rpad(regexp_replace(text, '[+-]\d\d:\d\d$|\D', '', 'g'), 20, '0') AS digits
    FROM texts
), parsed AS (
    SELECT *, try_strptime(digits, '%Y%m%d%H%M%S%f') AS wall_clock,
           if(zone = '', 0, try_cast(zone[:3] AS INT) * 60 + try_cast(zone[1] || zone[5:] AS INT))
               AS zone_minutes
    FROM shaped
    WHERE is_iso OR regexp_full_match(text, '\d{4}\.\d\d\.\d\d|\d{4}/\d\d/\d\d')
)
SELECT text, is_iso, wall_clock::DATE AS written_date,
       timezone('UTC', wall_clock - to_minutes(zone_minutes)) AS instant
FROM parsed
WHERE year(wall_clock) >= 1
