SELECT * FROM device_days
