SELECT * FROM device_days
WHERE tenant_id <> 'isp_03' OR event_date BETWEEN '2025-01-01' AND '2025-06-22'
