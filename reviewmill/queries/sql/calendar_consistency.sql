SELECT load_day, count(*) AS total_rows, count(*) - count(review_date) AS undated_rows,
       count(review_date) FILTER (yyyymmdd IS DISTINCT FROM strftime(review_date, '%Y%m%d'))
           AS wrong_yyyymmdd,
       count(review_date) FILTER (yyyymm IS DISTINCT FROM strftime(review_date, '%Y%m'))
           AS wrong_yyyymm,
       count(review_date) FILTER (year IS DISTINCT FROM year(review_date)
                                  OR quarter IS DISTINCT FROM quarter(review_date)
                                  OR month IS DISTINCT FROM month(review_date)
                                  OR day IS DISTINCT FROM day(review_date)) AS wrong_fields,
       count(*) FILTER (strftime(review_date, '%Y%m%d') > load_day) AS future_rows
FROM reviews
GROUP BY load_day
