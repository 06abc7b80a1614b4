SELECT tenant_id, device_id, event_date, reboot_count, avg_health_score
FROM device_days
WHERE reboot_count > 3 AND event_date >= '2025-05-31'
