SELECT * EXCLUDE (origin) FROM signal_sla_hours WHERE origin = 'landing'
