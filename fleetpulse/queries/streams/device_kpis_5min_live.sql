WITH arrivals AS (
    SELECT *, _ingest_timestamp <= TIMESTAMP '2025-06-29' AS in_first_run,
           time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end,
           max(event_timestamp) FILTER (in_first_run) OVER () - INTERVAL 90 MINUTE AS first_watermark,
           max(event_timestamp) OVER () - INTERVAL 90 MINUTE AS last_watermark
    FROM judged
    WHERE NOT set_aside AND event_timestamp <= _ingest_timestamp + INTERVAL 5 MINUTE
      AND NOT list_has_any(failed, ['signal_strength_in_range', 'throughput_non_negative'])
)
SELECT tenant_id, device_id, window_start, window_end,
       count(*) AS event_count,
       avg(signal_strength_dbm) AS avg_signal_dbm,
       avg(throughput_mbps_down) AS avg_throughput_down_mbps,
       max(connected_clients) AS peak_connected_clients,
       count(*) FILTER (reboot_flag) AS reboot_count,
       sum(error_count)::BIGINT AS total_errors
FROM arrivals
WHERE window_end <= last_watermark AND (in_first_run OR (window_end <= first_watermark) IS NOT TRUE)
  -- Where every watermark begins.
  AND window_end > TIMESTAMP '1970-01-01'
GROUP BY ALL
