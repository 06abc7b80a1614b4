SELECT tenant_id, device_id,
       (row_number() OVER (PARTITION BY tenant_id
                           ORDER BY round(avg(avg_health_score), 6), device_id))::INTEGER
           AS device_rank,
       avg(avg_health_score) AS avg_health_score,
       sum(reboot_count)::BIGINT AS total_reboots,
       sum(total_errors)::BIGINT AS total_errors,
       sum(poor_signal_events)::BIGINT AS poor_signal_events
FROM device_days
WHERE event_date >= '2025-06-23'
GROUP BY tenant_id, device_id
QUALIFY device_rank <= 50
