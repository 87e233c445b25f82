SELECT load_day,
       (row_number() OVER (PARTITION BY load_day ORDER BY size_bytes DESC, object_key))::INT
           AS size_rank,
       object_key, size_bytes, last_modified, count(*) OVER (PARTITION BY load_day) AS day_files
FROM landing_manifest
QUALIFY size_rank <= 5
