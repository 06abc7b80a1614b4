SELECT tenant_id, device_id,
       time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_timestamp) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS event_count,
       avg(signal_strength_dbm) AS avg_signal_dbm,
       avg(throughput_mbps_down) AS avg_throughput_down_mbps,
       max(connected_clients) AS peak_connected_clients,
       count(*) FILTER (reboot_flag) AS reboot_count,
       sum(error_count)::BIGINT AS total_errors
FROM streamed
GROUP BY ALL
