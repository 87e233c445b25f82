SELECT column_name FROM (DESCRIBE reviews) WHERE column_name <> 'load_day'
