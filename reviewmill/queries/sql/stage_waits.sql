SELECT * FROM decided_waits WHERE kind = 'coded'
