SELECT tenant_id, device_id, strftime(date_trunc('week', event_timestamp), '%Y-%m-%d') AS week_start,
       count(DISTINCT event_date)::INTEGER AS active_days,
       count(*) AS event_count,
       avg(health_score) AS avg_health_score,
       min(health_score) AS min_health_score,
       max(health_score) AS max_health_score,
       avg(signal_strength_dbm) AS avg_signal_dbm,
       avg(throughput_mbps_down) AS avg_throughput_down_mbps,
       count(*) FILTER (reboot_flag) AS reboot_count,
       sum(error_count)::BIGINT AS total_errors
FROM silver
GROUP BY ALL
