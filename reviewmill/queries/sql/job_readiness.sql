SELECT * EXCLUDE (kind) FROM outcomes_per_run WHERE kind = 'coded'
