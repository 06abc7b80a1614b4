SELECT 'device_health_daily' AS table_name, event_date, tenant_id, count(*) AS row_count,
       sum(event_count)::BIGINT AS control_total
FROM device_days GROUP BY ALL
UNION ALL
SELECT 'tenant_sla_hourly', event_date, tenant_id, count(*), sum(healthy_devices)::BIGINT
FROM sla_hours GROUP BY ALL
UNION ALL
SELECT 'reboot_events', event_date, tenant_id, count(*), count(DISTINCT device_id)
FROM silver WHERE reboot_flag GROUP BY ALL
UNION ALL
SELECT 'network_performance_daily', event_date, tenant_id, 1, active_devices
FROM network_days
