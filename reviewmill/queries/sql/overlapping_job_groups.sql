WITH RECURSIVE crawled AS (
    SELECT DISTINCT job_id, product_id FROM job_reviews
), links AS (
    SELECT DISTINCT a.job_id, b.job_id AS neighbour FROM crawled a JOIN crawled b USING (product_id)
), reached AS (
    SELECT job_id AS origin, job_id FROM crawled
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (job_id) WHERE origin < neighbour
), members AS (
    SELECT job_id, min(origin) AS group_id FROM reached GROUP BY job_id
), sizes AS (
    SELECT group_id, count(DISTINCT job_id) AS group_jobs,
           count(DISTINCT product_id) AS group_products
    FROM members
    JOIN crawled USING (job_id)
    GROUP BY group_id
)
SELECT job_id, group_id, group_jobs, group_products FROM members JOIN sizes USING (group_id)
