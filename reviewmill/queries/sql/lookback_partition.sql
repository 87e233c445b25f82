WITH empty_days AS (
    SELECT load_day, strptime(load_day, '%Y%m%d')::DATE AS load_date
    FROM load_gate
    WHERE load_day NOT IN (SELECT folder FROM landing_inventory)
)
SELECT load_day, folder AS found_day, (load_date - folder_date)::INT AS days_back, first_key
FROM empty_days
LEFT JOIN landing_inventory
       ON spelling = 'compact' AND folder_date BETWEEN load_date - 7 AND load_date - 1
QUALIFY row_number() OVER (PARTITION BY load_day ORDER BY folder_date DESC) = 1
