SELECT * EXCLUDE (origin) FROM days_by_origin WHERE origin = 'landing'
