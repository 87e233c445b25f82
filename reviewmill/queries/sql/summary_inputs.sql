WITH texts AS (
    SELECT job_id, sentiment, clean_text, max(coalesce(review_help_count, 0)) AS help_count
    FROM job_reviews
    WHERE job_id IN (SELECT coalesce(job_id, 'unknown') FROM summary_triggers)
      AND clean_text IS NOT NULL AND sentiment IN ('긍정', '부정', '중립')
    GROUP BY ALL
)
SELECT job_id, sentiment,
       (row_number() OVER (PARTITION BY job_id, sentiment
                           ORDER BY help_count DESC, clean_text))::INT AS text_rank,
       clean_text, help_count
FROM texts
QUALIFY text_rank <= 3
