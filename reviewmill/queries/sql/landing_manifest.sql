SELECT object_key, load_day, size_bytes, last_modified
FROM landing_objects
JOIN landing_keys USING (object_key)
WHERE load_day IS NOT NULL
