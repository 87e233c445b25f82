SELECT * EXCLUDE (kind, place) FROM live_retried_waits WHERE kind = 'live'
