WITH rebuilt AS (SELECT * FROM stream_document_refresh SEMI JOIN requested_jobs USING (job_id))
SELECT *, true AS refreshed FROM rebuilt
UNION ALL
SELECT *, false FROM stored_entries ANTI JOIN rebuilt USING (job_id)
