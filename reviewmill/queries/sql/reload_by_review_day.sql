-- A row survives unless a day that is loaded after the row got into the table is its own date.
SELECT load_day, yyyymmdd, count(*) FILTER (entered = '') AS stored_rows,
       count(*) FILTER (entered <> '') AS landed_rows
FROM (
    SELECT *, '' AS entered FROM reviews
    UNION ALL
    SELECT *, load_day FROM landed_reviews SEMI JOIN loadable_days USING (load_day)
) r
WHERE NOT EXISTS (FROM loadable_days d WHERE d.load_day = r.yyyymmdd AND d.load_day > r.entered)
GROUP BY ALL
