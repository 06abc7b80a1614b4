SELECT * FROM network_days
