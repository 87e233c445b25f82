SELECT folder, spelling, folder_date, count(*) AS objects,
       count(*) FILTER (object_key LIKE '%.json.gz') AS gzip_json_objects,
       sum(size_bytes)::BIGINT AS total_bytes, min(object_key) AS first_key
FROM landing_objects
JOIN landing_keys USING (object_key)
GROUP BY ALL
