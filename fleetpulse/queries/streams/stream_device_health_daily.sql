SELECT tenant_id, device_id, event_date,
       count(*) AS event_count,
       avg(signal_strength_dbm) AS avg_signal_dbm,
       avg(throughput_mbps_down) AS avg_throughput_down_mbps,
       avg(throughput_mbps_up) AS avg_throughput_up_mbps,
       avg(connected_clients) AS avg_connected_clients,
       max(connected_clients) AS peak_connected_clients,
       count(*) FILTER (reboot_flag) AS reboot_count,
       sum(error_count)::BIGINT AS total_errors,
       count(*) FILTER (signal_strength_dbm BETWEEN -80 AND -71) AS poor_signal_events
FROM streamed
GROUP BY ALL
