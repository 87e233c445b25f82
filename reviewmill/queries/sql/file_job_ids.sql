SELECT m.object_key, m.load_day, coalesce(j.strings['job_id'], 'unknown') AS job_id
FROM landing_manifest m
LEFT JOIN landing_lines l ON l.object_key = m.object_key AND l.line_no = 1
LEFT JOIN json_strings j ON j.source = 'landing' AND j.raw = l.raw_line AND encode(j.text) = j.raw
