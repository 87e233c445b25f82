WITH jobs AS (
    SELECT cnt > 0 AS accepted, job_id IN (SELECT job_id FROM stored_documents) AS known
    FROM job_review_counts
), counts AS (
    SELECT count(*) FILTER (accepted AND known) AS matched_count,
           count(*) FILTER (accepted AND NOT known) AS inserted_count,
           count(*) FILTER (NOT accepted) AS refused_count,
           (SELECT count(*) FROM stored_documents) AS documents_before
    FROM jobs
)
SELECT matched_count, matched_count AS modified_count, inserted_count, refused_count,
       documents_before - matched_count AS untouched_count, documents_before,
       documents_before + inserted_count AS documents_after
FROM counts
