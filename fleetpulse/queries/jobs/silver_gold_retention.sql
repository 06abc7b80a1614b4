WITH stored AS (
    SELECT 'silver' AS table_name, tenant_id, event_date FROM silver
    UNION ALL SELECT 'device_health_daily', tenant_id, event_date FROM device_days
    UNION ALL SELECT 'tenant_sla_hourly', tenant_id, event_date FROM sla_hours
    UNION ALL SELECT 'reboot_events', tenant_id, event_date FROM silver WHERE reboot_flag
    UNION ALL SELECT 'network_performance_daily', tenant_id, event_date FROM network_days
),
runs(run_date, first_left, first_kept) AS (
    VALUES ('2025-06-30', '', '2024-06-30'), ('2026-06-20', '2024-06-30', '2025-06-20')
)
SELECT run_date, table_name, tenant_id,
       count(*) AS rows_before,
       count(*) FILTER (event_date < first_kept) AS rows_expired,
       count(*) FILTER (event_date >= first_kept) AS rows_kept,
       min(event_date) FILTER (event_date >= first_kept) AS oldest_kept_date
FROM stored JOIN runs ON event_date >= first_left
GROUP BY ALL
